"""Trip statistics for each hotspot (cluster) of a model. ``pickups`` are trips with their position as features.

Trips are always aggregated first, so window functions run over only a few rows per hotspot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.vectors import all_finite
from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.numbering import exact_medians
from pointfold.operators.points import assemble_features
from pointfold.workspace import checkpoint

# HyperLogLog precision, giving a relative standard error of 0.8%.
_SKETCH_BITS = 14


def profile_hotspots(pickups: DataFrame, model: Model) -> DataFrame:
    """Return ``n``, ``share``, ``riders``, ``mean_fare``, ``median_distance`` and ``peak_hour`` per hotspot."""
    derived = {
        "hour": F.hour("pickup_ts"),
        "metered": _finite_or_null("distance"),
        "fare": _finite_or_null("fare"),
    }
    # Grouping sets aggregate each hotspot's trips by hour and by distance in a single scan.
    trip_stats_df = checkpoint(
        assign(pickups.withColumns(derived), model)
        .groupingSets(
            [["cluster_id", "hour"], ["cluster_id", "metered"]],
            "cluster_id",
            "hour",
            "metered",
        )
        .agg(
            (F.grouping("hour") == 0).alias("by_hour"),
            F.count("*").alias("trips"),
            F.sum("passengers").alias("riders"),
            F.sum("fare").alias("takings"),
            F.count("fare").alias("fares"),
        )
    )
    hourly_df = trip_stats_df.filter("by_hour")
    trip_count = F.sum("trips")
    hour = F.col("hour")
    hotspots_df = hourly_df.groupBy("cluster_id").agg(
        trip_count.alias("n"),
        (trip_count / hourly_df.agg(trip_count).first()[0]).alias("share"),
        F.sum("riders").alias("riders"),
        F.try_divide(F.sum("takings"), F.sum("fares")).alias("mean_fare"),
        F.max_by(hour, F.when(hour.isNotNull(), F.struct("trips", -hour))).alias(
            "peak_hour"
        ),
    )
    medians_df = exact_medians(trip_stats_df, "cluster_id", "metered", "trips").toDF(
        "cluster_id", "median_distance"
    )
    return hotspots_df.join(medians_df, "cluster_id", "left").select(
        "cluster_id",
        "n",
        "share",
        "riders",
        "mean_fare",
        "median_distance",
        "peak_hour",
    )


def origin_destination_flows(pickups: DataFrame, model: Model) -> DataFrame:
    """Return the origin-destination matrix: ``n``, ``share`` of the origin's trips, and ``mean_fare``."""
    origins_df = assign(pickups, model).withColumnRenamed("cluster_id", "from_cluster")
    destinations_df = assign(assemble_features(origins_df, ["drop_x", "drop_y"]), model)
    flows_df = destinations_df.groupBy(
        "from_cluster", F.col("cluster_id").alias("to_cluster")
    ).agg(F.count("*").alias("n"), F.avg(_finite_or_null("fare")).alias("mean_fare"))
    return flows_df.select(
        "from_cluster", "to_cluster", "n", _share_within("from_cluster"), "mean_fare"
    )


def daily_drift(pickups: DataFrame, model: Model) -> DataFrame:
    """Return each hotspot's daily trip share, mean position, and ``drift`` since its previous day with trips."""
    daily_df = (
        assign(pickups.filter(F.col("pickup_ts").isNotNull()), model)
        .groupBy("cluster_id", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )
    date_window = Window.partitionBy("cluster_id").orderBy("pickup_date")
    drift = F.hypot(
        *[F.col(name) - F.lag(name).over(date_window) for name in ("mean_x", "mean_y")]
    )
    share = _share_within("pickup_date")
    return daily_df.select(
        "cluster_id",
        "pickup_date",
        "n",
        share,
        "mean_x",
        "mean_y",
        drift.alias("drift"),
    )


def radius_percentiles(
    points: DataFrame, model: Model, percents: Sequence[int], rank_error: float = 5e-4
) -> DataFrame:
    """Return ``n`` and approximate percentiles of the distance to the centre (``r<percent>``) per cluster."""
    probabilities = [percent / 100 for percent in percents]
    radii = F.percentile_approx("distance", probabilities, int(1 / rank_error)).alias(
        "radii"
    )
    clusters_df = (
        assign(points, model).groupBy("cluster_id").agg(F.count("*").alias("n"), radii)
    )
    radius_cols = [
        F.col("radii")[i].alias(f"r{percent}") for i, percent in enumerate(percents)
    ]
    return clusters_df.select("cluster_id", "n", *radius_cols)


def count_distinct_cabs(pickups: DataFrame, model: Model) -> DataFrame:
    """Return exact ``n_trips`` and approximate ``n_cabs`` per hotspot and ``period`` (a day, or ``all``).

    Each trip is added to one daily HyperLogLog sketch; the overall estimate merges those sketches.
    """
    daily_df = (
        assign(
            pickups.filter(
                F.col("pickup_ts").isNotNull() & F.col("cab_id").isNotNull()
            ),
            model,
        )
        .groupBy("cluster_id", F.to_date("pickup_ts").alias("day"))
        .agg(
            F.count("*").alias("n_trips"),
            F.hll_sketch_agg("cab_id", _SKETCH_BITS).alias("cabs"),
        )
    )
    periods_df = daily_df.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return periods_df.groupBy("cluster_id", "period").agg(
        F.sum("n_trips").alias("n_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("cabs")).alias("n_cabs"),
    )


def _finite_or_null(name: str) -> Column:
    return F.when(all_finite(name), F.col(name))


def _share_within(key: str) -> Column:
    return (F.col("n") / F.sum("n").over(Window.partitionBy(key))).alias("share")
