"""Normalize prompt, instruction and message records with mixed layouts into canonical turns.

The nested field paths of each record are hashed into a schema fingerprint. Each distinct fingerprint is
matched against the declared layouts once, and records are then converted using the matching layout.
To support another export format, declare a ``ChatLayout``; no conversion code is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pointfold.llm.expressions import (
    digest,
    text_or_empty,
    pack_columns,
    unpack_columns,
)
from pointfold.operators.layout import lookup_join
from pointfold.workspace import materialize

TURNS_PER_PART = 256


@dataclass(frozen=True)
class FieldTurnSpec:
    """Spec for a fixed-role turn whose text is the non-empty values at ``paths``, joined by blank lines.

    The first path must be in the schema unless the turn is ``optional``. Empty optional turns are omitted.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> list[str]:
        return [] if self.optional else [self.paths[0]]

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *[
                F.nullif(_extract_string(record, path), F.lit(""))
                for path in self.paths
            ],
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Spec that maps each element of the list at ``path`` to a turn. Roles not in ``renamed`` are unchanged."""

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def convert_message(message: Column) -> Column:
            role = _extract_string(message, self.role)
            renames = [F.when(role == old, new) for old, new in self.renamed.items()]
            return _build_turn(
                F.coalesce(*renames, role), _extract_string(message, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"),
            convert_message,
        )


@dataclass(frozen=True)
class ChatLayout:
    name: str
    parts: tuple[FieldTurnSpec | MessageListSpec, ...]

    def required(self) -> list[str]:
        return [path for part in self.parts for path in part.required()]


_SYSTEM_TURN = FieldTurnSpec("system", ("system",), optional=True)

# Common fine-tuning data layouts. If a schema matches several, the first takes precedence.
LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageListSpec("messages", "role", "content"))
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    ChatLayout("turns", (MessageListSpec("turns", "role", "text"),)),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction", "input")),
            FieldTurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("question",)),
            FieldTurnSpec("assistant", ("answer",)),
        ),
    ),
)


def with_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout`` and ``turns`` from ``record_col``, a JSON string or struct column.

    A layout matches any schema that contains all its required paths. Null roles and texts become empty
    strings. Records that are null, are not JSON objects or match no layout are kept, with null ``layout``
    and ``turns``; count them by fingerprint to find missing layouts. Duplicate rows are preserved, and other
    columns pass through unless an output column has the same name. ``records`` is scanned twice.
    """
    is_json = isinstance(records.schema[record_col].dataType, StringType)
    parsed = (
        F.try_parse_json(record_col) if is_json else F.to_variant_object(record_col)
    )
    depth = 1 + max(path.count(".") for layout in layouts for path in layout.required())
    df = pack_columns(records, parsed=parsed)
    df = df.withColumn("paths", F.array_sort(field_paths(F.col("parsed"), depth)))
    df = df.withColumn("fingerprint", F.lower(F.hex(digest(F.to_json("paths")))))

    schemas = df.select("fingerprint", "paths").distinct()
    matches = [
        F.size(F.array_except(F.lit(layout.required()), "paths")) == 0
        for layout in layouts
    ]
    first_match = F.coalesce(
        *[
            F.when(match, layout.name)
            for match, layout in zip(matches, layouts, strict=True)
        ]
    )
    layout_lookup = materialize(
        schemas.select("fingerprint", first_match.alias("layout"))
    )

    conversions = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*[part.turns(F.col("parsed")) for part in layout.parts]),
        )
        for layout in layouts
    ]
    output_cols = {
        "schema_fingerprint": F.col("fingerprint"),
        "layout": F.col("layout"),
        "turns": F.coalesce(*conversions),
    }
    return unpack_columns(
        lookup_join(df, layout_lookup, ["fingerprint"], "left"), output_cols
    )


def field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, such as ``messages[].role``, up to ``depth`` levels deep."""

    def get_child_paths(prefix: Column, child: Column) -> Column:
        return F.transform(
            field_paths(child, depth - 1), lambda path: F.concat(prefix, path)
        )

    def expand_entry(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]
        elements = _array_or_empty(F.try_variant_get(child, "$", "array<variant>"))
        item_paths = F.flatten(
            F.transform(
                elements,
                lambda item: get_child_paths(F.concat(name, F.lit("[].")), item),
            )
        )
        return F.concat(
            F.array(name),
            get_child_paths(F.concat(name, F.lit(".")), child),
            F.array_distinct(item_paths),
        )

    fields = F.try_variant_get(value, "$", "map<string, variant>")
    paths = (
        F.map_keys(fields)
        if depth == 1
        else F.flatten(F.transform(F.map_entries(fields), expand_entry))
    )
    return _array_or_empty(paths)


def group_turns(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART, key: str = "conv_id"
) -> DataFrame:
    """Group ``(key, turn, role, text)`` rows into ``(key, part, record)`` records in the ``turns`` layout.

    Conversations are split into ranges of ``turns_per_part`` turn numbers to spread very long ones across
    tasks; concatenating the formatted parts gives the full conversation. Null turn numbers sort last, ties
    are broken by role and then text, and duplicate rows are preserved. Null roles and texts become empty
    strings, and rows with a null key form a single conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    part = F.floor(turn_number / turns_per_part)
    numbered_turn = F.struct(
        turn_number.alias("number"),
        _build_turn(F.col("role"), F.col("text")).alias("turn"),
    )
    turns = F.sort_array(F.collect_list(numbered_turn))["turn"]
    return df.groupBy(key, part.alias("part")).agg(
        F.struct(turns.alias("turns")).alias("record")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )


def _extract_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _array_or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array())
