"""Jobs that assign points to the clusters of stored models and export the assignments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.distances import approximate_euclidean
from pointfold.functions.sparse import sparse_metric
from pointfold.operators.assign import (
    assign,
    assign_by_metrics,
    assign_from_table,
    distances_to_centres,
)
from pointfold.operators.corrections import LabelledTrips
from pointfold.operators.layout import range_batch_filters, hot_key_salt, spread
from pointfold.operators.members import paginate_members
from pointfold.operators.radius import join_within_radius
from pointfold.plans.inputs import (
    CITY_BLOCKS,
    HOURS,
    load_pickups,
    load_profiles,
    load_stored_centres,
    load_stored_model,
)
from pointfold.plans.scoring import GENERAL_METRICS
from pointfold.sources.results import (
    format_listing_line,
    write_in_cluster_order,
    write_listing,
)
from pointfold.sources.tables import read_table, overwrite_table
from pointfold.workspace import output_folder, materialize

# Kilometres per degree of longitude and of latitude in the city.
KM_PER_DEGREE = (81.0, 111.2)


def assign_nearest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each trip with its nearest hotspot. Trips without valid coordinates get a null label."""
    trips_df = read_table(spark, data_dir, "trips").select(
        "trip_id", F.array("x", "y").alias("features")
    )
    labelled_df = assign(trips_df, load_stored_model(spark, data_dir, "hotspots")).drop(
        "features"
    )
    return overwrite_table(labelled_df, output_folder(spark, output), "labelled")


def assign_sparse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the nearest centre for each sparse pickup count vector. Malformed vectors get a null label."""
    vectors_df = read_table(spark, data_dir, "cab_visits").select(
        "point_id", F.col("pickups").alias("features")
    )
    model = load_stored_model(spark, data_dir, "blocks", CITY_BLOCKS)
    labelled_df = assign(vectors_df, model, sparse_metric(CITY_BLOCKS)).drop("features")
    return overwrite_table(labelled_df, output_folder(spark, output), "labelled")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank the distances from each cab profile to every shift centre."""
    shift_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    distances_df = distances_to_centres(load_profiles(spark, data_dir), shift_model)
    return distances_df.select("point_id", "cluster_id", "distance", "place")


def assign_named_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cab profile to its nearest shift centre under every general-purpose metric."""
    shift_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    labelled_df = assign_by_metrics(
        load_profiles(spark, data_dir), shift_model, GENERAL_METRICS
    )
    return labelled_df.select("point_id", "metric", "cluster_id", "distance")


def longer_leg(a: Column, b: Column) -> Column:
    """Return the Chebyshev distance in kilometres: the greater of the east-west and north-south distances."""
    return F.greatest(
        *[F.abs(a[axis] - b[axis]) * km for axis, km in enumerate(KM_PER_DEGREE)]
    )


def assign_custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest hotspot using a custom distance metric, ``longer_leg``."""
    labelled_df = assign(
        load_pickups(spark, data_dir),
        load_stored_model(spark, data_dir, "hotspots"),
        longer_leg,
    )
    return labelled_df.select("trip_id", "cluster_id", "distance")


def nearest_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's nearest taxi stand and the great-circle distance to it in metres."""
    stands_df = load_stored_centres(spark, data_dir, "stands")
    labelled_df = assign_from_table(
        spread(load_pickups(spark, data_dir)), stands_df, "great_circle"
    )
    return labelled_df.select(
        "trip_id", "cluster_id", F.col("distance").alias("metres")
    )


def stand_coverage(
    spark: SparkSession, data_dir: str, metres: float = 250.0
) -> DataFrame:
    """Count the pickups and distinct cabs within ``metres`` of each taxi stand.

    Pickups are repartitioned by cab before the join, so each task aggregates its own cabs and shuffles only
    totals. Hot cab keys are salted across several tasks, so only they need a cross-partition distinct count.
    """
    stands_df = load_stored_centres(spark, data_dir, "stands")
    points_df = load_pickups(spark, data_dir)
    salted_df = points_df.withColumn("salt", hot_key_salt(points_df, "cab_id"))
    partition_keys = ["cab_id", "salt"]
    joined_df = join_within_radius(
        salted_df, stands_df, metres, deal=lambda df: spread(df, by=partition_keys)
    )
    visits_df = joined_df.groupBy("cluster_id", *partition_keys).count()
    cab_id = F.col("cab_id")
    is_hot_key = F.col("salt") > 0
    n_cabs = F.count(F.when(~is_hot_key, cab_id)) + F.count_distinct(
        F.when(is_hot_key, cab_id)
    )
    counts_df = visits_df.groupBy("cluster_id").agg(
        F.sum("count").alias("n_pickups"), n_cabs.alias("n_cabs")
    )
    return (
        stands_df.select("cluster_id").join(counts_df, "cluster_id", "left").fillna(0)
    )


def approx_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cab profile to an entry in a large codebook, at most 10% farther than the true nearest."""
    codebook_df = load_stored_centres(spark, data_dir, "codebook")
    labelled_df = assign_from_table(
        spread(load_profiles(spark, data_dir)), codebook_df, approximate_euclidean(0.1)
    )
    return labelled_df.select("point_id", "cluster_id", "distance")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trip ids for each hotspot, in pages of 1,000."""
    return paginate_members(
        load_pickups(spark, data_dir),
        load_stored_model(spark, data_dir, "hotspots"),
        "trip_id",
    )


def order_by_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pickups sorted by hotspot, each with a global row number."""
    labelled_df = assign(
        load_pickups(spark, data_dir), load_stored_model(spark, data_dir, "hotspots")
    )
    output_df = labelled_df.select("cluster_id", "trip_id", "x", "y")
    return write_in_cluster_order(output_df, "trip_id", output_folder(spark, output))


def result_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text listing of every pickup and its hotspot, and return each line with its trip id."""
    hotspot_model = load_stored_model(spark, data_dir, "hotspots")
    labelled_df = materialize(
        assign(load_pickups(spark, data_dir), hotspot_model).select(
            "cluster_id", "trip_id", "features"
        )
    )
    write_listing(labelled_df, hotspot_model, "trip_id", output_folder(spark, output))
    return labelled_df.select(
        "trip_id", format_listing_line(hotspot_model).alias("line")
    )


def assignments_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Create the labelled trips table if it does not exist, then upsert all corrections in batches."""
    table = LabelledTrips(
        spark,
        output_folder(spark, output),
        load_stored_model(spark, data_dir, "hotspots"),
    )
    if not table.exists():
        table.create(read_table(spark, data_dir, "trips"))
    fixes_df = read_table(spark, data_dir, "trip_fixes")
    for batch_filter in range_batch_filters(fixes_df, F.col("fix_id"), batches):
        table.merge(fixes_df.filter(batch_filter))
    return table.read()
