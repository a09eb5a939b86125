"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. All but the last
return only ``COLUMNS``. Null and empty texts pass the filters and are dropped by the mixing stage, which
samples only documents that contain words. See the operators for handling of duplicate rows and null keys.

    python corpus_pipeline.py tables/ out/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.llm import bpe
from pointfold.llm.batches import sanitize_text
from pointfold.llm.jobs import TOKENIZER, learn_corpus_lexicon, read_corpus
from pointfold.llm.line_dedup import drop_repeated_lines
from pointfold.llm.mixing import mix_sources
from pointfold.llm.ngram_join import drop_near_duplicates
from pointfold.llm.toxicity import drop_toxic
from pointfold.llm.vocabulary import Vocabulary
from pointfold.session import build_session
from pointfold.sources.tables import overwrite_table
from pointfold.workspace import output_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels."""
    return drop_toxic(docs.select(*COLUMNS), learn_corpus_lexicon(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by at least three documents from all but one. No documents are dropped."""
    deduplicated_df = drop_repeated_lines(docs.select(*COLUMNS))
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingles, Jaccard similarity threshold 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with smoothed source weights, targeting the input word count. Oversampled documents repeat."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_bytes`` and flag whether the round trip is lossless."""
    hashed_df = docs.select(
        *COLUMNS, F.sha2(sanitize_text("text"), 256).alias("text_sha256")
    )
    metadata_cols = ["doc_id", "lang", "source", "n_chars"]
    encoded_df = bpe.round_trip(
        hashed_df, Vocabulary.load(TOKENIZER), keep=[*metadata_cols, "text_sha256"]
    )
    is_lossless = (F.sha2("decoded", 256) == F.col("text_sha256")).alias("is_lossless")
    return encoded_df.select(*metadata_cols, "n_tokens", "token_bytes", is_lossless)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a table under ``output`` that the next stage reads."""
    output_dir = output_folder(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
