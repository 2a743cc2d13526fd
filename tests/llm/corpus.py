"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "Twice the same.",
    "Twice the same.",
    "it's  they'LL\n\n   we've 'd ''s",
    "1234567 3.14 ٣٤٥ ½",
    "été İstanbul ΟΔΟΣ, straße é. ǅ",
    "数据处理。 　 データ  x  y\u0085 z \x1c\x1f w",
    "\U0001f469‍\U0001f467 \x00 \x7f ﻿ �",
    "<|endoftext|> and <|startoftext|>.",
    "trailing space ",
    " " + "a" * 5001,
    "=" * 3000 + "\n" * 700,
]

_SYLLABLES = {
    "aa": "ka lo mi tu ne ra sho".split(),
    "bb": "erst ung sch ein zw lich üb".split(),
    "cc": "eau oi qué ç ière aux gn".split(),
    "dd": "да не ко ст ры жи бл".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def prose(words, seed=0, lang="aa"):
    """Generate deterministic text with the given word count in a synthetic language."""
    rng = random.Random(f"{seed}{lang}")

    def generate_word():
        letters = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        return letters + rng.choice([""] * 8 + [",", "."])

    return " ".join(generate_word() for _ in range(words))


def edge_case_documents():
    """Return edge-case texts, prose of varying lengths, one very long text and a duplicate row."""
    texts = [*EDGE_CASE_TEXTS, *(prose(n * n, n) for n in range(1, 40)), prose(60_000)]
    return [*enumerate(texts), (5, texts[5])]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    for name in (*names, "odd.name"):
        df = df.selectExpr("*", f"'clash' AS `{name}`")
    return df
