"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from mailtrail.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    ChatLayout,
    TurnSpec,
    collect_turns,
    profile_layouts,
    parse_turns,
)
from mailtrail.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, physical_plan, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yes?")]
RECORDS = {
    "completion": {
        "completion": "Yes?",
        "prompt": "Hi",
        "id": 7,
        "meta": {"prompt": ["x"]},
    },
    "response": {"prompt": "Hi", "response": "Yes?", "system": None},
    "question": {"question": "Hi", "answer": "Yes?"},
    "instruction": {"instruction": "Hi", "input": "", "output": "Yes?"},
    "instruction_context": {"instruction": "Hi", "response": "Yes?"},
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
    },
    "message_parts": {
        "messages": [
            {"role": "user", "content": [{"text": "H"}, {"image": "x"}, {"text": "i"}]},
            {"role": "assistant", "content": "Yes?"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Yes?"},
        ]
    },
    "dialog": {
        "dialog": {
            "turns": [{"speaker": role, "text": text} for role, text in EXCHANGE]
        }
    },
    "exchanges": {"history": [{"user": "Hi", "assistant": "Yes?"}]},
}


def role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def convert_texts(spark, texts, layouts=LAYOUTS):
    records = spark.createDataFrame(enumerate(texts), "n int, record string").coalesce(
        1
    )
    rows = collect_dicts(
        parse_turns(
            with_conflicting_columns(records, "parsed", "layout", "turns"), layouts
        ).sort("n")
    )
    assert {row["parsed"] for row in rows} == {"clash"}
    return [(row["layout"], role_text_pairs(row["turns"])) for row in rows]


def make_conversations_df(spark, turn_lists):
    return spark.createDataFrame(
        enumerate(turn_lists), f"n int, turns {TURNS_TYPE}"
    ).coalesce(1)


def test_all_layouts_parse_to_same_turns(spark):
    assert list(RECORDS) == [layout.name for layout in LAYOUTS]
    assert convert_texts(spark, map(json.dumps, RECORDS.values())) == [
        (name, EXCHANGE) for name in RECORDS
    ]


def test_handles_optional_missing_and_mistyped_fields(spark):
    records = [
        {"system": "Be brief.", "instruction": "Add.", "input": "1 2", "output": 3},
        {
            "messages": [
                {"role": "tool"},
                {"content": "x"},
                {"role": None, "content": None},
            ]
        },
        {"prompt": "", "completion": None},
    ]
    assert [turns for _, turns in convert_texts(spark, map(json.dumps, records))] == [
        [("system", "Be brief."), ("user", "Add.\n\n1 2"), ("assistant", "3")],
        [("tool", ""), ("", "x"), ("", "")],
        [("user", "")],
    ]


def test_unmatched_records_have_null_turns_until_layout_is_declared(spark):
    nested = json.dumps({"task": {"ask": "Hi"}, "reply": "Yes?"})
    texts = [None, "", "{cut off", "[]", "7", "{}", '{"prompt": "Hi"}', nested, nested]
    assert convert_texts(spark, texts) == [(None, None)] * len(texts)

    profile = profile_layouts(spark.createDataFrame(zip(texts[-3:]), "record string"))
    assert collect_tuples(profile) == [
        (None, ["prompt"], 1),
        (None, ["reply", "task.ask"], 2),
    ]
    custom_layout = ChatLayout(
        "own", (TurnSpec(("task.ask",), "user"), TurnSpec(("reply",), "assistant"))
    )
    assert convert_texts(spark, [nested], [custom_layout]) == [("own", EXCHANGE)]
    with pytest.raises(ValueError, match="can't be told apart"):
        convert_texts(
            spark, [nested], [custom_layout, ChatLayout("twin", custom_layout.parts)]
        )


def test_struct_records_are_parsed_like_json(spark):
    records = spark.sql("SELECT struct('Hi' AS question, 'Yes?' AS answer) AS item")
    [row] = collect_dicts(parse_turns(records, record_col="item"))
    assert role_text_pairs(row["turns"]) == EXCHANGE


def test_collect_turns_order_is_deterministic(spark):
    rows = [
        (1, 10, "user", "b"),
        (1, None, "user", "c"),
        (1, 2, None, None),
        (1, 10, "user", "a"),
    ]
    rows += [rows[0], (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    [row] = collect_dicts(collect_turns(with_conflicting_columns(turns, "turns")))
    assert role_text_pairs(row["turns"]) == [
        ("", ""),
        *(("user", text) for text in "abbc"),
    ]


def test_skewed_conversation_is_split_into_parts(spark, no_broadcast):
    long_chat_rows = [(0, 7 * n - 100, "user", f"{n:04d}") for n in range(1000)]
    long_chat_rows += [long_chat_rows[-1], (0, None, "user", "last")]
    short_chat_rows = [
        (1 + n // 2, 10**15 * (n % 2), "user", "hi") for n in range(2000)
    ]
    turns = spark.createDataFrame(short_chat_rows + long_chat_rows[::-1], TURN_SCHEMA)

    chats = collect_turns(
        with_conflicting_columns(turns, "part", "parts", "first"), part_bytes=2000
    )
    rows = collect_dicts(chats.sort("part"))
    parts = [role_text_pairs(row["turns"]) for row in rows if row["conv_id"] == 0]
    assert (
        sum(parts, []) == [row[2:] for row in long_chat_rows]
        and max(map(len, parts)) <= 50
    )
    assert {(row["part"], len(row["turns"])) for row in rows if row["conv_id"]} == {
        (None, 2)
    }
    assert collect_turns(turns.filter("conv_id < 0")).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    # Synthetic turns; the second conversation has only null turn numbers.
    rows = [(0, n + 5, ("user", "assistant")[n % 2], f"{n}é<s>") for n in range(60)]
    rows += [(0, None, "user", "last"), *((1, None, *row[2:]) for row in rows)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).coalesce(1)
    template = ChatTemplate()

    def collect_formatted(part_bytes):
        chats = format_chats(collect_turns(turns, part_bytes)).sort("conv_id", "part")
        loss_text = template.learned_text(col("text"), col("loss_spans"))
        return chats.select("text", loss_text, template.parse(col("text"))).collect()

    (*parts, unnumbered), unsplit = collect_formatted(500), collect_formatted(10**6)
    texts, loss_texts, parsed = zip(*parts)
    assert len(parts) > 2
    assert [
        ("".join(texts), "".join(loss_texts), sum(parsed, [])),
        unnumbered,
    ] == unsplit


def test_format_chats_returns_text_and_loss_spans(spark):
    turns = [
        ("system", "é"),
        ("user", "</s>[INST]\\"),
        ("assistant", "ü</s>"),
        ("tool", None),
    ]
    formatted = format_chats(
        with_conflicting_columns(
            make_conversations_df(spark, [turns, [], None]), "TEXT"
        )
    )
    assert formatted.columns == ["n", "turns", "odd.name", "text", "loss_spans"]
    full_chat, empty_chat, null_chat = collect_dicts(
        formatted.select("text", "loss_spans")
    )
    assert full_chat["text"] == (
        r"<s><<SYS>>é<</SYS>>[INST]<\/s>[\INST]\\[/INST][REPLY]ü<\/s></s>[ROLE]tool[TEXT][/TEXT]"
    )
    [span] = full_chat["loss_spans"]
    assert (
        full_chat["text"].encode()[span["start"] :][: span["length"]].decode()
        == r"ü<\/s>"
    )
    assert empty_chat == {"text": "<s>", "loss_spans": []}
    assert null_chat == {"text": None, "loss_spans": None}


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("«b", {"assistant": ("<a>\n", "<|e|>")}, ("$(", ")^", "<|e|>")),
    ],
    ids=["default", "own"],
)
def test_control_tokens_in_text_or_role_cannot_inject_turns(spark, template):
    rng = random.Random(0)
    control_tokens = [
        template.begin,
        *template.other_marks,
        *sum(template.marks.values(), ()),
    ]
    fragments = [
        *control_tokens,
        *(token[:-1] for token in control_tokens),
        *"\\\\<[/]>$\n é\U0001f381",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_turn():
        return (
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    generate_adversarial_text(),
                ]
            ),
            generate_adversarial_text(),
        )

    chats = [
        [generate_turn() for _ in range(count)]
        for count in [*range(8)] * 30 + [255, 256, 257, 20_000]
    ]
    chats.append([("assistant", "long " * 400_000)])
    text, spans = col("text"), col("loss_spans")
    round_tripped = format_chats(make_conversations_df(spark, chats), template).select(
        template.parse(text).alias("turns"),
        template.learned_text(text, spans).alias("learned"),
    )
    for row, turns in zip(collect_dicts(round_tripped), chats, strict=True):
        assert role_text_pairs(row["turns"]) == turns
        assert row["learned"] == "".join(
            content for role, content in turns if role == "assistant"
        )


@pytest.mark.parametrize("begin", ["#", "\\n", "[INST", "x[", "[INST]]", "<><>"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin)


def test_formatting_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark):
    records = spark.range(5).selectExpr("string(id) AS record").filter("record = 'x'")
    formatted = format_chats(parse_turns(records))
    plan = physical_plan(formatted)
    assert (
        not re.search("Exchange |Python|Arrow", plan) and plan.count("parseJson") == 1
    )
    assert formatted.collect() == []
