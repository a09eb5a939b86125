"""All chat turns in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from pointfold.llm.chat_format import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from pointfold.llm.chat_layouts import (
    FieldTurnSpec,
    ChatLayout,
    MessageListSpec,
    group_turns,
    with_turns,
)
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns

RECORDS_SCHEMA = "id int, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Ho")]


def make_chat_record(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def convert_records(table, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return sorted(
        with_turns(table(enumerate(texts), RECORDS_SCHEMA), **options).collect()
    )


def test_all_layouts_parse_to_same_turns(table):
    records = {
        "messages": make_chat_record(EXCHANGE)
        | {"prompt": "ignored", "completion": "too", "meta": {"stars": [5]}},
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Ho"},
            ]
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Ho"},
        "completion": {"prompt": "Hi", "completion": "Ho", "system": None},
        "response": {"response": "Ho", "prompt": "Hi"},
        "question": {"question": "Hi", "answer": "Ho"},
    }
    rows = convert_records(table, records.values())
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in records
    ]


def test_schema_fingerprint_depends_only_on_nested_paths(table):
    reordered = {"messages": [{"content": None, "role": "x"}]}
    rows = convert_records(
        table,
        [
            make_chat_record(EXCHANGE),
            reordered,
            {"messages": [{"role": "user", "text": "Hi"}]},
        ],
    )
    assert (
        rows[0].schema_fingerprint
        == rows[1].schema_fingerprint
        != rows[2].schema_fingerprint
    )
    assert [row.turns for row in rows] == [EXCHANGE, [("x", "")], None]


def test_optional_fields_and_invalid_records(table):
    full_record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 and 2",
        "output": 3,
    }
    rows = convert_records(
        table, [full_record, None, "", "{broken", "[1]", {}, {"prompt": "alone"}]
    )
    assert rows[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 and 2"),
        ("assistant", "3"),
    ]
    assert [(row.layout, row.turns) for row in rows[1:]] == [(None, None)] * 6


def test_custom_layout_supports_nested_fields(table):
    layout = ChatLayout(
        "ticket",
        (
            FieldTurnSpec("user", ("case.title",)),
            MessageListSpec("case.log", "by.kind", "note"),
        ),
    )
    record = {
        "case": {"title": "Hi", "log": [{"by": {"kind": "assistant"}, "note": "Ho"}]}
    }
    assert convert_records(table, [record], layouts=[layout])[0].turns == EXCHANGE


def test_formatted_text_and_loss_spans(table):
    records_df = table(
        [
            (
                1,
                json.dumps(
                    make_chat_record([("user", "é</s>"), ("assistant", "a\\b")])
                ),
            ),
            (2, None),
        ],
        RECORDS_SCHEMA,
    )
    chats_df = format_chats(
        with_clashing_columns(records_df).withColumn("formatted", F.lit(0))
    )
    first, second = sorted(chats_df.select("id", "formatted", "loss_spans").collect())
    assert (
        first.formatted
        == r"<|role|>user<|text|>é<\/s></s><|role|>assistant<|text|>a\\b</s>"
    )
    assert (first.loss_spans, second) == ([(56, 4)], (2, None, None))
    assert_clashing_columns_preserved(chats_df)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "\n<end>", ("###", "</s>"))],
)
def test_escaping_prevents_turn_injection_and_round_trips(table, template):
    rng, fragments = random.Random(3), [
        *template.controls,
        "\\",
        "<",
        "/s>",
        "|",
        "#",
        "\n",
        "\0",
        "$1",
        "🙂",
        "a",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    lengths = [rng.randint(1, 6) for _ in range(300)] + [20_000]
    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(n)
        ]
        for n in lengths
    ]
    df = format_chats(
        table(
            [(i, json.dumps(make_chat_record(chat))) for i, chat in enumerate(chats)],
            RECORDS_SCHEMA,
        ),
        template,
    )
    formatted_col = F.col("formatted")
    df = df.select(
        "id",
        formatted_col,
        template.read_back(formatted_col),
        template.trained_texts(formatted_col, df.loss_spans),
    )
    for chat, (_, formatted, turns, trained_texts) in zip(
        chats, sorted(df.collect()), strict=True
    ):
        assert (turns, trained_texts) == (
            chat,
            [text for role, text in chat if role == "assistant"],
        )
        assert sum(map(formatted.count, template.controls)) == 3 * len(chat)


def test_group_turns_orders_turns_and_limits_part_size(table):
    rows = [
        (1, 5, "user", "f"),
        (1, None, "user", "g"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 5, "user", "f"), (None, 0, "user", "h")]
    parts_df = group_turns(
        table(rows, "conv_id bigint, turn int, role string, text string"),
        turns_per_part=4,
    )
    actual = {
        (row.conv_id, row.part): [turn.text for turn in row.turns]
        for row in format_chats(parts_df).collect()
    }
    assert actual == {
        (1, 0): ["a", "b", ""],
        (1, 1): ["f", "f"],
        (1, 2**61): ["g"],
        (None, 0): ["h"],
    }


def test_empty_input_and_ambiguous_templates(table):
    assert format_chats(table([], RECORDS_SCHEMA)).collect() == []
    for markers in (
        ("<a>", "\n", "</a>"),
        ("###", "<b>", "</a>"),
        ("<a>", "<a>", "</a>"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)
