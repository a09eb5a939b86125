import hashlib
import os
import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointfold.llm import bpe, jobs
from pointfold.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "t",
    "d",
    "a",
    "aa",
    "é",
    "字",
    "1",
    "²",
    "!",
    "=",
    "🙂",
    "\x00",
    "\x1c",
]
FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "　",
    "́",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    )


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_tokenizers_library(vocabulary, library, texts):
    ids = bpe._encode(pa.array(["skipped", *texts])[1:], vocabulary)
    assert ids.to_pylist() == [expected_ids(library, text) for text in texts]
    assert bpe._decode(ids, vocabulary).to_pylist() == texts


def test_job_digests_match_tokenizers_library(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = expected_ids(library, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(jobs.token_digests(spark, sample_dir)) == to_multiset(expected)


def test_edge_case_rows_round_trip(table, vocabulary, library):
    long_word = "".join(random.Random(1).choices("abcdefgh", k=30_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "no key"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 50_001),
        (5, long_word),
    ]
    rows.append((6, random_text(0, 500_000)))
    round_trip_df = bpe.decode(
        bpe.encode(with_clashing_columns(table(rows)), vocabulary), vocabulary
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), row.decoded)
        for row in round_trip_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(expected_ids(library, text)), text or "")
        for doc_id, text in rows
    )
    assert_clashing_columns_preserved(
        round_trip_df.drop("text", "token_ids", "decoded")
    )


def test_long_word_needs_few_merge_passes(vocabulary, library, monkeypatch):
    passes = []
    original_without_overlaps = bpe._without_overlaps

    def record_pass(merges):
        passes.append(len(merges))
        return original_without_overlaps(merges)

    monkeypatch.setattr(bpe, "_without_overlaps", record_pass)
    word = "".join(random.Random(2).choices(string.ascii_lowercase, k=200_000))
    assert bpe._encode(pa.array([word]), vocabulary).to_pylist() == [
        expected_ids(library, word)
    ]
    assert len(passes) < 200


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(
    table, vocabulary, library
):
    truncated_ids = (
        expected_ids(library, "ok 🙂")[:-1] + expected_ids(library, "字")[:1]
    )
    df = table(
        [(1, None), (2, [None, -5, 15496, 10**12]), (3, truncated_ids)],
        "id int, token_ids array<bigint>",
    )
    decoded_df = bpe.decode(df, vocabulary, keep=["id"])
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "Hello",
        3: library.decode(truncated_ids),
    }


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Synthetic input: deliberately corrupted text.
    docs = spark.sql("SELECT cast(X'61FF62' AS string) AS text, 'earlier' AS decoded")
    assert bpe.round_trip(docs, vocabulary).select("decoded").first()[0] == "a�b"


def test_empty_table(table, vocabulary):
    assert bpe.round_trip(table([]), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
