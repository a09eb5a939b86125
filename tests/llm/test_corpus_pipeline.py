import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pointfold.llm import bpe
from tests.llm.corpus import random_text

NOTICE = "This notice stands under many documents."
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(("row", "score", "n_tokens"), pa.string())
)


def write_corpus(data_dir, documents, toxic_by_id):
    rows = [
        {"doc_id": doc_id, "text": text, "source": source, "row": "extra"}
        for doc_id, text, source in documents
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(list(toxic_by_id), pa.int64()),
        "toxic": pa.array(toxic_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    # Synthetic corpus: every tenth document contains made-up toxic terms.
    documents = [
        (
            doc_id,
            random_text(doc_id, 60)
            + " zorpan zorpel" * (doc_id % 10 == 0)
            + f"\n{NOTICE}" * (doc_id < 9),
            "ab"[doc_id % 7 == 1],
        )
        for doc_id in range(300)
    ]
    documents += [
        (300, documents[11][1], "a"),
        (301, documents[12][1] + " edited", "a"),
        (302, random_text(0.1, 9000), "a"),
    ]
    documents += [
        (303, None, "a"),
        (304, "", "a"),
        (None, "no key", None),
        (305, "twice", "a"),
        (305, "twice", "a"),
    ]
    write_corpus(
        tmp_path, documents, {doc_id: int(doc_id % 10 == 0) for doc_id in range(200)}
    )

    encoded = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(table.column_names) for table in stage_outputs} == {
        corpus_pipeline.COLUMNS
    }
    non_toxic, line_deduped, doc_deduped, _ = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in stage_outputs
    )
    assert {doc_id for doc_id, *_ in documents} - set(non_toxic) == set(
        range(0, 300, 10)
    )
    assert [
        doc_id for doc_id, row in line_deduped.items() if NOTICE in row["text"]
    ] == [8]
    assert set(line_deduped) == set(non_toxic) and all(
        row["n_chars"] == len(row["text"]) for row in line_deduped.values()
    )
    assert set(line_deduped) - set(doc_deduped) == {300, 301}
    count_before_mix, count_after_mix = (
        table["source"].to_pylist().count("b") for table in stage_outputs[2:]
    )
    assert count_after_mix > 1.2 * count_before_mix

    assert len(encoded) == len(stage_outputs[-1]) and all(
        row.is_lossless for row in encoded
    )
    token_ids = pa.array([np.frombuffer(row.token_bytes, "<i4") for row in encoded])
    assert bpe._decode(token_ids, vocabulary).to_pylist() == [
        doc_deduped[row.doc_id]["text"] for row in encoded
    ]


def test_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], {})
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
