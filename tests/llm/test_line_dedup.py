import pytest

from pointfold.llm import jobs, jobs_sql
from pointfold.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    query_documents,
    with_clashing_columns,
)

NOTICE = "All rights reserved."


def run_line_dedup(docs_df, **options):
    return to_multiset(
        drop_repeated_lines(docs_df, **options).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_documents(jobs_sql.REPEATED_LINE_REPORT, sample_dir)
    assert to_multiset(jobs.repeated_line_report(spark, sample_dir)) == expected
    assert any(row[2] for row in expected)


def test_last_document_keeps_all_occurrences_of_repeated_line(table):
    rows = [
        (1, f"one\n{NOTICE}\ntwo"),
        (2, f"\t {NOTICE.upper()}\r\n\n{NOTICE}"),
        (3, f"{NOTICE}\n{NOTICE}"),
    ]
    assert run_line_dedup(table(rows)) == to_multiset(
        [(1, "one\ntwo", 3, 1), (2, "", 3, 2), (3, rows[2][1], 2, 0)]
    )


def test_keeps_short_rare_and_non_ascii_case_variant_lines(table):
    short = "é" * 19
    rare = "held by only two documents"
    accented = [
        "Élan is the word of the day",
        "élan is the word of the day",
        "ÉLAN is the word of the day",
    ]
    texts = [
        f"{short}\n{accented[0]}\n{rare}\n{rare}",
        f"{short}\n{accented[1]}\n{rare}",
        f"{short}\n{accented[2]}",
    ]
    assert run_line_dedup(table(enumerate(texts))) == to_multiset(
        (i, t, t.count("\n") + 1, 0) for i, t in enumerate(texts)
    )


def test_nulls_and_duplicate_keys(table):
    rows = [
        (1, None),
        (2, ""),
        (None, NOTICE),
        (5, NOTICE),
        (5, NOTICE),
        (5, f"own\n{NOTICE}"),
        (7, NOTICE),
    ]
    expected = [
        (1, "", 1, 0),
        (2, "", 1, 0),
        (None, "", 1, 1),
        (5, "", 1, 1),
        (5, "", 1, 1),
        (5, "own", 2, 1),
    ]
    assert run_line_dedup(table(rows)) == to_multiset([*expected, (7, NOTICE, 1, 0)])
    assert not any(row[3] for row in run_line_dedup(table(rows[3:])))


def test_high_frequency_line_and_very_long_documents(table):
    long_text = "\n".join(f"this is line number {number}" for number in range(60_000))
    rows = [(doc_id, f"{doc_id}\n{NOTICE}") for doc_id in range(3, 2000)] + [
        (doc_id, f"{long_text}\nend") for doc_id in range(3)
    ]
    expected = [(doc_id, str(doc_id), 2, 1) for doc_id in range(3, 1999)] + [
        (1999, f"1999\n{NOTICE}", 2, 0)
    ]
    expected += [
        (0, "end", 60_001, 60_000),
        (1, "end", 60_001, 60_000),
        (2, f"{long_text}\nend", 60_001, 0),
    ]
    assert run_line_dedup(table(rows)) == to_multiset(expected)


def test_preserves_extra_columns_and_overwrites_output_columns(table):
    rows = [(key, NOTICE, "x") for key in "abc"]
    docs_df = with_clashing_columns(
        table(rows, "url string, body string, n_lines string")
    )
    result_df = drop_repeated_lines(docs_df, key="url", text="body")
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert to_multiset(result_df.select("url", "body", "n_lines")) == to_multiset(
        [("a", "", 1), ("b", "", 1), ("c", NOTICE, 1)]
    )
    assert_clashing_columns_preserved(result_df)


def test_empty_input_and_invalid_threshold(table):
    assert not run_line_dedup(table([]))
    with pytest.raises(ValueError, match="min_documents"):
        drop_repeated_lines(table([]), min_documents=1)
