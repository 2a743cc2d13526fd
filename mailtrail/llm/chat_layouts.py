"""Normalize chat records of various layouts to canonical turns, using only Spark built-ins.

A record is a JSON object. Those of its nested field paths that any layout uses are hashed into a
fingerprint. The fingerprint selects a declared `ChatLayout`, which maps fields to roles and texts.
Paths separate keys with `.` and denote array elements with `[]`, as in `messages[].content`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    isnull,
    lit,
    ltrim,
    map_entries,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from mailtrail.folders import materialize
from mailtrail.llm.chat_template import CONTINUATION_COL
from mailtrail.llm.columns import column, unique_column_name
from mailtrail.operators.joins import lookup_join

TURNS_TYPE = "array<struct<role: string, text: string>>"
PART_BYTES = 2**20

# Approximate overhead per turn, excluding its role and text.
_TURN_BYTES = 32


@dataclass(frozen=True)
class TurnSpec:
    """Mapping for one turn: a role, fixed or read from `role_at`, and text joined from `text_at`."""

    text_at: tuple[str, ...]
    role: str = ""
    role_at: str | None = None

    def paths(self) -> list[str]:
        """Return the field paths that this turn reads."""
        return [*self.text_at, *([self.role_at] if self.role_at else [])]

    def read(self, record: Column, roles: Mapping[str, str]) -> Column:
        """Return a one-turn array, or an empty one if the role is fixed and no text field exists."""
        texts = array_compact(
            array(*(_extract_text(record, path) for path in self.text_at))
        )
        text = array_join(array_remove(texts, ""), "\n\n").alias("text")
        if not self.role_at:
            turn = struct(lit(self.role).alias("role"), text)
            return array_compact(array(when(size(texts) > 0, turn)))
        role = coalesce(_extract_text(record, self.role_at), lit(""))
        if roles:
            role = coalesce(create_map(*map(lit, chain(*roles.items())))[role], role)
        return array(struct(role.alias("role"), text))


@dataclass(frozen=True)
class ForEach:
    """Mapping that applies `turns` to each element of the array `at`, using relative paths."""

    at: str
    turns: tuple[TurnSpec, ...]

    def paths(self) -> list[str]:
        """Return the field paths that these turns read."""
        return [f"{self.at}[].{path}" for turn in self.turns for path in turn.paths()]

    def read(self, record: Column, roles: Mapping[str, str]) -> Column:
        """Extract the turns from all array elements, in order."""
        entries = try_variant_get(record, f"$.{self.at}", "array<variant>")
        return flatten(
            transform(
                entries,
                lambda entry: concat(*(t.read(entry, roles) for t in self.turns)),
            )
        )


@dataclass(frozen=True)
class ChatLayout:
    """Mapping from a record schema to turns. `roles` maps source role names to canonical ones."""

    name: str
    parts: tuple[TurnSpec | ForEach, ...]
    optional: tuple[str, ...] = ("system",)
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return all field paths that the layout reads."""
        return {path for part in self.parts for path in part.paths()}

    def shapes(self) -> Iterable[frozenset[str]]:
        """Yield every set of field paths that a record of this layout may have."""
        for count in range(len(self.optional) + 1):
            for omitted in combinations(self.optional, count):
                yield frozenset(self.paths().difference(omitted))


_SYSTEM_TURN = TurnSpec(("system",), "system")

# Common layouts in public instruction and chat datasets.
LAYOUTS = (
    ChatLayout(
        "completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            TurnSpec(("question",), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
        optional=("system", "input"),
    ),
    ChatLayout(
        "instruction_context",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "context"), "user"),
            TurnSpec(("response",), "assistant"),
        ),
        optional=("system", "context"),
    ),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, ForEach("messages", (TurnSpec(("content",), role_at="role"),))),
    ),
    ChatLayout(
        "message_parts",
        (
            _SYSTEM_TURN,
            ForEach(
                "messages", (TurnSpec(("content", "content[].text"), role_at="role"),)
            ),
        ),
        optional=("system", "messages[].content"),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            ForEach("conversations", (TurnSpec(("value",), role_at="from"),)),
        ),
        roles={"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "dialog",
        (
            _SYSTEM_TURN,
            ForEach("dialog.turns", (TurnSpec(("text",), role_at="speaker"),)),
        ),
    ),
    ChatLayout(
        "exchanges",
        (
            _SYSTEM_TURN,
            ForEach(
                "history",
                (TurnSpec(("user",), "user"), TurnSpec(("assistant",), "assistant")),
            ),
        ),
    ),
)


def parse_turns(
    df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS, record_col: str = "record"
) -> DataFrame:
    """Add each record's `fingerprint`, `layout` name and `turns`, without a shuffle.

    `record_col` is a JSON string or a struct. Fields that no layout uses are ignored. For turns in
    an array, a missing role or text becomes an empty string. Null, malformed or unrecognized
    records get a null layout and turns; use `profile_layouts` to inspect them. All rows and columns
    are preserved, except that existing columns named like the three new ones are replaced.
    """
    names_by_paths = _layout_names_by_paths(layouts)
    known_paths = sorted(set().union(*names_by_paths))
    parsed = col(temp_col := unique_column_name(df, "parsed"))
    record_paths = field_paths(
        parsed, max(path.count(".") + path.count("[") + 1 for path in known_paths)
    )

    map_args = chain(
        *(
            (_hash_paths(lit(sorted(paths))), lit(name))
            for paths, name in names_by_paths.items()
        )
    )
    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(part.read(parsed, layout.roles) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        df.withColumn(temp_col, _parse_record(df, record_col))
        .withColumn(
            "fingerprint", _hash_paths(array_intersect(lit(known_paths), record_paths))
        )
        .withColumn("layout", create_map(*map_args)[col("fingerprint")])
        .withColumn("turns", coalesce(*turn_exprs))
        .drop(temp_col)
    )


def profile_layouts(
    df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    record_col: str = "record",
    max_depth: int = 6,
) -> DataFrame:
    """Count `records` for each set of field `paths` and its matching `layout`, if any."""
    records = df.select(column(record_col).alias("record"))
    paths = sort_array(field_paths(_parse_record(records, "record"), max_depth)).alias(
        "paths"
    )
    return (
        parse_turns(records, layouts)
        .groupBy("layout", paths)
        .agg(F.count("*").alias("records"))
    )


def collect_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `turns`) rows.

    A conversation of up to `part_bytes` becomes one row with a null `part`. Larger ones are split
    into equal ranges of turn numbers, one per `part_bytes`, so that no task has to hold them whole.
    `part` gives their order, and `is_continuation` is true for all but the first, so that
    `format_chats` emits the begin marker once. Turns with the same number stay in the same part.

    Turns are sorted by `turn` (nulls last), then by role and text; duplicates are kept. A null role
    or text becomes an empty string. Rows with a null `conv_id` are dropped. Other columns are
    ignored, and empty input yields empty output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_rows = df.filter("conv_id IS NOT NULL").select("conv_id", "turn", role, text)
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    turns = transform(sorted_turns, lambda row: struct(row["role"], row["text"])).cast(
        TURNS_TYPE
    )
    aggregated = (
        _with_part(turn_rows, part_bytes)
        .groupBy("conv_id", "part")
        .agg(turns.alias("turns"))
    )
    return aggregated.withColumn(CONTINUATION_COL, zeroifnull("part") > 0)


def field_paths(value: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, truncated at `max_depth`."""

    def collect_paths(node: Column, prefix: Column, remaining_depth: int) -> Column:
        if not remaining_depth:
            return array(prefix)
        object_entries = transform(
            map_entries(try_variant_get(node, "$", "map<string, variant>")),
            lambda entry: entry.withField("key", concat(lit("."), entry["key"])),
        )
        array_entries = transform(
            try_variant_get(node, "$", "array<variant>"),
            lambda entry: struct(lit("[]").alias("key"), entry.alias("value")),
        )
        child_paths = transform(
            coalesce(object_entries, array_entries),
            lambda child: collect_paths(
                child["value"], concat(prefix, child["key"]), remaining_depth - 1
            ),
        )
        return coalesce(array_distinct(flatten(child_paths)), array(prefix))

    return transform(
        collect_paths(value, lit(""), max_depth), lambda path: ltrim(path, lit("."))
    )


def _with_part(turn_rows: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's `part`. Finding the long conversations shuffles only their aggregates."""
    turn_number = col("turn").cast("double")
    total_bytes = F.sum(octet_length("role") + octet_length("text") + _TURN_BYTES)
    conversation_stats = turn_rows.groupBy("conv_id").agg(
        ceil(total_bytes / part_bytes).alias("parts"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("numbers"),
    )
    long_conversations = materialize(
        conversation_stats.filter("parts > 1"), "long-conversations"
    )
    # Turns with a null number go last, or in part 0 if the conversation has no numbered turns.
    null_position = col("first").isNotNull().cast("int")
    relative_position = coalesce(
        (turn_number - col("first")) / col("numbers"), null_position
    )
    with_stats = lookup_join(turn_rows, long_conversations, ["conv_id"], "left")
    return with_stats.withColumn("part", floor(relative_position * col("parts")))


def _parse_record(df: DataFrame, record_col: str) -> Column:
    record = column(record_col)
    is_string = df.select(record).dtypes[0][1] == "string"
    return try_parse_json(record if is_string else to_json(record))


def _hash_paths(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _layout_names_by_paths(layouts: Sequence[ChatLayout]) -> dict[frozenset[str], str]:
    names: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.shapes():
            if names.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {names[paths]} and {layout.name} can't be told apart"
                )
    return names


def _extract_text(record: Column, path: str) -> Column:
    """Return the value at `path` as a string, or null. Values under `[]` are concatenated."""
    head, array_marker, rest = path.partition("[].")
    entries = try_variant_get(record, f"$.{head}", "array<variant>")
    if array_marker:
        return array_join(
            transform(entries, lambda entry: _extract_text(entry, rest)), ""
        )
    return when(entries.isNull(), try_variant_get(record, f"$.{head}", "string"))
