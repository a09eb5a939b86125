"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.chat_layouts import LAYOUTS, ChatLayout, with_turns
from pointfold.llm.expressions import let, running_totals


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their
    first character, and backslashes are doubled. This prevents turn injection and is fully reversible.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.turn_start, self.text_start, self.turn_end)
        is_nested = sum(a in b for a in markers for b in markers) > len(markers)
        if is_nested or any(
            b.startswith(a[i:])
            for a in markers
            for b in markers
            for i in range(1, len(a))
        ):
            raise ValueError("markers must not overlap or contain one another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_chars = re.escape(
            "".join(sorted({"\\", *(control[0] for control in self.controls)}))
        )
        control_pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(
            text, f"(?s)[{first_chars}](?<=(?={control_pattern}).)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_back(self, formatted: Column) -> Column:
        """Parse ``formatted`` into turns of type ``array<struct<role, text>>``."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        raw_turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            F.transform(
                raw_turns, lambda raw: F.split(raw, re.escape(self.text_start), 2)
            ),
            parse_turn,
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: F.substr(data, span["start"] + 1, span["length"]),
            )

        return F.transform(
            let(formatted.cast("binary"), extract),
            lambda part: self.unescape(part.cast("string")),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Add the ``with_turns`` columns, the training text ``formatted`` and its loss mask ``loss_spans``.

    Each turn with a trained role gets one ``(start, length)`` span over its text. Spans use zero-based UTF-8
    byte offsets, matching byte-level tokenizers. Empty texts yield empty spans, and nothing is truncated.
    Both columns are null when ``turns`` is null; see ``with_turns`` for invalid records and name collisions.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.text_start),
        )
        rendered = F.concat(
            header, template.escape(turn["text"]), F.lit(template.turn_end)
        )
        is_trained = turn["role"].isin(*template.trained_roles)
        return F.struct(
            rendered.alias("written"),
            F.octet_length(header).alias("head"),
            is_trained.alias("trained"),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.octet_length(turn["written"]) + turn["head"]
        length = end - len(template.turn_end.encode()) - start
        return F.when(
            turn["trained"],
            F.struct(
                start.cast("int").alias("start"), length.cast("int").alias("length")
            ),
        )

    def concat_turns(rendered_turns: Column) -> Column:
        end_offsets = running_totals(
            F.transform(rendered_turns["written"], F.octet_length)
        )
        spans = F.array_compact(
            F.zip_with(rendered_turns, end_offsets, build_loss_span)
        )
        return F.struct(
            F.array_join(rendered_turns["written"], "").alias("text"),
            spans.alias("spans"),
        )

    df = with_turns(records, layouts, record_col).withColumn(
        "formatted", let(F.transform("turns", render_turn), concat_turns)
    )
    return df.withColumns(
        {"formatted": F.col("formatted.text"), "loss_spans": F.col("formatted.spans")}
    )
