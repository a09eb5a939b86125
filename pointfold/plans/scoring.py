"""Jobs that compute distances and similarities between vector pairs. Malformed pairs get a null score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.distances import great_circle
from pointfold.functions.sparse import sparse_euclidean, sparse_euclidean_to
from pointfold.functions.vectors import all_finite
from pointfold.operators.layout import spread
from pointfold.operators.neighbours import find_nearest_neighbours
from pointfold.operators.scoring import (
    with_comparison,
    with_distance,
    with_similarities,
)
from pointfold.plans.inputs import CITY_BLOCKS, load_profiles, load_stored_model
from pointfold.sources.tables import read_table

GENERAL_METRICS = ("euclidean", "manhattan", "cosine", "tanimoto", "zero")


def score_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance for each vector pair."""
    return _distances(spark, data_dir, "euclidean")


def score_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Manhattan distance for each vector pair."""
    return _distances(spark, data_dir, "manhattan")


def score_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine distance for each vector pair."""
    return _distances(spark, data_dir, "cosine")


def score_tanimoto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Tanimoto distance for each vector pair. It equals the Jaccard distance for binary vectors."""
    return _distances(spark, data_dir, "tanimoto")


def score_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline metric, which is 0 for every valid vector pair."""
    return _distances(spark, data_dir, "zero")


def score_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity (1 - distance) for each vector pair under every general-purpose metric."""
    return with_similarities(
        read_table(spark, data_dir, "vector_pairs"), GENERAL_METRICS
    ).drop("a", "b")


def compare_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the element-wise differences of each vector pair and truncate the result to an integer."""
    return with_comparison(read_table(spark, data_dir, "vector_pairs")).select(
        "pair_id", "cmp"
    )


def score_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance in metres from each trip's pickup to its drop-off."""
    pickup = [F.col("x"), F.col("y")]
    dropoff = [F.col("drop_x"), F.col("drop_y")]
    metres = F.when(all_finite(*pickup, *dropoff), great_circle(pickup, dropoff))
    return read_table(spark, data_dir, "trips").select(
        "trip_id", metres.alias("metres")
    )


def score_euclidean_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sparse pickup count vector's Euclidean distance to its drop-off vector and to a dense centre."""
    centre = load_stored_model(spark, data_dir, "blocks", CITY_BLOCKS).centres[0]
    pickups = F.col("pickups")
    dropoffs = F.col("dropoffs")
    return read_table(spark, data_dir, "cab_visits").select(
        "point_id",
        sparse_euclidean(pickups, dropoffs, CITY_BLOCKS).alias("pair_distance"),
        sparse_euclidean_to(pickups, centre).alias("center_distance"),
    )


def approx_similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each cab profile by cosine similarity."""
    return find_nearest_neighbours(
        spread(load_profiles(spark, data_dir)), "point_id", 5
    )


def _distances(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return with_distance(read_table(spark, data_dir, "vector_pairs"), metric).select(
        "pair_id", "distance"
    )
