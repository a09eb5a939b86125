import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointfold.llm import jobs


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least"),
    [
        (jobs.toxicity_scores, "toxic", 0.5, 0.93),
        (jobs.quality_scores, "quality", 0.3, 0.98),
    ],
)
def test_balanced_accuracy_on_held_out_labels(
    spark, tmp_path, job, label, threshold, least
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    # Flip the held-out labels to detect leakage: a job that trained on them would fail the accuracy check.
    input_labels = [
        1 - value if held_out(doc_id) else value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: input_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert all(
        (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= threshold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    correct_by_class = [
        [
            row.predicted == y
            for row in held_out_rows
            if true_labels.get(row.doc_id) == y
        ]
        for y in (0, 1)
    ]
    assert sum(sum(correct) / len(correct) for correct in correct_by_class) / 2 >= least
