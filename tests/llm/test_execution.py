"""Check that JVM-only corpus jobs use no Python operators and that jobs tolerate executor loss."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pointfold.llm import jobs
from pointfold.llm.chat_format import format_chats
from pointfold.llm.chat_layouts import group_turns
from pointfold.llm.fingerprints import with_fingerprints
from tests.llm.corpus import to_multiset


def fingerprinted(spark, data_dir):
    return with_fingerprints(jobs.read_corpus(spark, data_dir))


def formatted(spark, data_dir):
    return format_chats(group_turns(jobs.read_corpus(spark, data_dir, "conversations")))


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_line_report,
        fingerprinted,
        jobs.url_verdicts,
        formatted,
        jobs.quality_scores,
    ],
)
def test_plans_have_no_python_operators_or_cross_joins(
    spark, sample_dir, monkeypatch, job
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        plans.append(executed_plan(writer._df))
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(executed_plan(job(spark, sample_dir)))
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "job", [jobs.repeated_line_report, jobs.mixed_documents, jobs.similar_documents]
)
def test_results_unchanged_after_cache_and_shuffle_file_loss(
    spark, sample_dir, request, job
):
    expected = to_multiset(job(spark, sample_dir))
    losses = request.getfixturevalue("losses")
    result_df = job(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(result_df) == expected
    assert losses
