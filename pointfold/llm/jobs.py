"""Predefined jobs over the corpus tables, each called as ``job(spark, data_dir)``.

The tables are Parquet files in one directory: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.llm import bpe
from pointfold.llm.embedding_dedup import find_near_duplicate_vectors
from pointfold.llm.lexicon_learning import learn_lexicon
from pointfold.llm.line_dedup import drop_repeated_lines
from pointfold.llm.mixing import mix_sources
from pointfold.llm.ngram_join import near_duplicate_groups
from pointfold.llm.quality import fit_and_score_corpus
from pointfold.llm.toxicity import Lexicon, score_toxicity
from pointfold.llm.url_filter import apply_url_rules, build_rule_table
from pointfold.llm.vocabulary import Vocabulary

TOKENIZER = "byte_bpe_50k.json"
ALLOWED_SITES = ("com/", "www.example.com/en/")
BLOCKED_SITES = ("example.com/en/", "net/es/", "net/fr/")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout split reserved for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", F.col(label).alias("label"))


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return learn_lexicon(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines dropped per document and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the site rules, including rules that match its aliases."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        build_rule_table(spark, ALLOWED_SITES, BLOCKED_SITES),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        read_corpus(spark, data_dir), vocabulary, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine threshold of 0.95, mark one per group to keep, and add the measured recall."""
    result = find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training labels."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    )
    return _with_prediction(scored, 0.5)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at the same size so that no source dominates, returning one row per sample."""
    sampled = mix_sources(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )
    return sampled.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model fitted on all training labels."""
    scored = fit_and_score_corpus(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(scored, 0.3)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(read_corpus(spark, data_dir), width=4, threshold=0.85)


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
