"""Render turns as training text with a loss mask, and parse it back, using only Spark built-ins.

Control strings delimit each turn. Inside a turn's text they are escaped with a backslash after the
first character, and backslashes are doubled. This prevents text from injecting a turn or being
tokenized as a control token, and the escaping is fully reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from mailtrail.functions.json_text import evaluate_once
from mailtrail.llm.columns import column

# Boolean column that flags rows continuing a conversation started in another row.
CONTINUATION_COL = "is_continuation"

_SUMS_PER_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders `begin`, then each turn wrapped in the two `marks` for its role.

    For any other role, the three `other_marks` delimit the role name and the text.
    The loss mask covers the texts of the `learned` role.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string has at least two characters, and no backslash"
            )
        openers = {self.other_marks[0], *(opener for opener, _ in self.marks.values())}
        if len(openers) <= len(self.marks) or not openers.isdisjoint(self._closers()):
            raise ValueError("each role needs an opening mark of its own")
        for left, right in product(controls, repeat=2):
            suffix_overlaps = any(
                right.startswith(left[i:]) for i in range(1, len(left))
            )
            if suffix_overlaps or (left != right and left in right):
                raise ValueError(f"the control strings {left} and {right} can overlap")

    def render(self, turns: Column, is_continuation: Column | bool = False) -> Column:
        """Render turns as a struct of `text` and `loss_spans` (0-based `start`, `length`, in bytes).

        The begin marker is omitted where `is_continuation` is true.
        """
        begin = when(lit(is_continuation), "").otherwise(self.begin)

        def build_text_and_spans(parts: Column) -> Column:
            rendered_turns = transform(
                parts, lambda p: concat(p["opener"], p["body"], p["closer"])
            )
            offsets = _exclusive_prefix_sums(
                transform(rendered_turns, octet_length), octet_length(begin)
            )
            spans = zip_with(
                parts,
                offsets,
                lambda part, offset: when(
                    part["learned"],
                    struct(
                        (offset + octet_length(part["opener"])).alias("start"),
                        octet_length(part["body"]).alias("length"),
                    ),
                ),
            )
            text = concat(begin, array_join(rendered_turns, ""))
            return struct(text.alias("text"), array_compact(spans).alias("loss_spans"))

        return evaluate_once(
            transform(turns, lambda turn: self._part(turn)), build_text_and_spans
        )

    def parse(self, text: Column) -> Column:
        """Parse text produced by `render` back into turns."""
        body = regexp_replace(text, rf"\A{re.escape(self.begin)}", "")
        chunks = split(body, _alternation_pattern(self._closers()))
        return transform(array_remove(chunks, ""), lambda chunk: self._turn(chunk))

    def learned_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by `loss_spans`, concatenated and unescaped."""

        def extract_spans(content: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: substring(content, span["start"] + 1, span["length"]).cast(
                    "string"
                ),
            )

        return self.unescape(
            array_join(evaluate_once(text.cast("binary"), extract_spans), "")
        )

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in the text."""
        for control in ("\\", *self._controls()):
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _controls(self) -> list[str]:
        return list(
            dict.fromkeys([self.begin, *chain(*self.marks.values()), *self.other_marks])
        )

    def _closers(self) -> list[str]:
        return [self.other_marks[2], *(closer for _, closer in self.marks.values())]

    def _part(self, turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        map_args = chain(
            *((lit(name), lit(list(pair))) for name, pair in self.marks.items())
        )
        markers = create_map(*map_args)[role]
        before_role, before_text, after_text = map(lit, self.other_marks)
        fallback_opener = concat(before_role, self.escape(role), before_text)
        return struct(
            coalesce(markers[0], fallback_opener).alias("opener"),
            self.escape(text).alias("body"),
            coalesce(markers[1], after_text).alias("closer"),
            (role == self.learned).alias("learned"),
        )

    def _turn(self, chunk: Column) -> Column:
        known_role_cases = (
            when(
                chunk.startswith(opener), array(lit(role), _strip_prefix(chunk, opener))
            )
            for role, (opener, _) in self.marks.items()
        )
        fallback = split(
            _strip_prefix(chunk, self.other_marks[0]),
            _alternation_pattern(self.other_marks[1:2]),
        )
        return evaluate_once(
            coalesce(*known_role_cases, fallback),
            lambda pair: struct(
                self.unescape(get(pair, 0)).alias("role"),
                self.unescape(get(pair, 1)).alias("text"),
            ),
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate | None = None,
    turns_col: str = "turns",
) -> DataFrame:
    """Add each conversation's training `text` and `loss_spans`, without a shuffle.

    Each turn of the `learned` role gets one span covering exactly its escaped text. A null role or
    text is treated as empty, an empty array yields only the begin marker, and null turns yield
    nulls. All rows and columns are preserved; existing `text` and `loss_spans` are replaced.

    The begin marker is omitted where the optional `is_continuation` column is true, so the parts of
    a conversation concatenate to its full text. Span offsets are relative to each row's text.
    """
    is_continuation = (
        col(CONTINUATION_COL) if CONTINUATION_COL in conversations.columns else False
    )
    rendered = (template or ChatTemplate()).render(column(turns_col), is_continuation)
    passthrough_cols = [
        name
        for name in conversations.columns
        if name.lower() not in ("text", "loss_spans")
    ]
    # A generator evaluates the struct only once, however often its fields are used downstream.
    return conversations.select(*map(column, passthrough_cols), inline(array(rendered)))


def _exclusive_prefix_sums(sizes: Column, initial: Column) -> Column:
    """Return the exclusive prefix sums of `sizes`, starting at `initial`.

    Appending to an array copies it, so sums are computed within small blocks and across blocks.
    """

    def scan(values: Column, start: Column) -> Column:
        sums = aggregate(
            values,
            array(start).cast("array<int>"),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, size(values))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, scan(totals, initial), scan))

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), array_size(values) + 1, lit(_SUMS_PER_BLOCK))
        return transform(
            block_starts, lambda start: F.slice(values, start, _SUMS_PER_BLOCK)
        )

    return evaluate_once(evaluate_once(sizes, split_into_blocks), scan_blocks)


def _strip_prefix(text: Column, prefix: str) -> Column:
    return substr(text, lit(len(prefix) + 1))


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
