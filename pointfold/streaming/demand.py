"""Count pickups per hotspot and hour from a stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.layout import build_range_filter
from pointfold.operators.points import assemble_features
from pointfold.sources.numbered import BatchLog
from pointfold.streaming.common import create_stream_writer

# Hours are wall-clock offsets from this epoch, so they do not depend on the session time zone.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_COUNTS_SCHEMA = "cluster_id bigint, hour bigint, n bigint, riders bigint"


class HotspotDemand:
    """Maintains hourly counts of trips uploaded within ``hours`` after pickup. The rest go to ``not_on_time``.

    Trips may arrive out of order and more than once. A watermark would silently drop late files, so
    counted trips are stored in a table sorted by hour instead, and each batch is deduplicated against
    only the hours it touches. Retrying a batch after a failure overwrites its previous output.
    """

    def __init__(self, spark: SparkSession, output: str, model: Model, hours: int = 2):
        self._spark = spark
        self._output = output
        self._model = model.require(2)
        self._hours = hours
        self._counted = BatchLog(
            spark,
            f"{output}/counted",
            f"trip_id bigint, {_COUNTS_SCHEMA}",
            _sort_by_hour,
        )
        self._counts = BatchLog(spark, f"{output}/counts", _COUNTS_SCHEMA, _sum_counts)

    def start(
        self, trips: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the counts query and the query that writes ``not_on_time``."""
        deadline = F.col("pickup_ts") + F.make_dt_interval(hours=F.lit(self._hours))
        is_on_time = F.coalesce(
            F.col("upload_ts").between(F.col("pickup_ts"), deadline), F.lit(False)
        )
        points = assemble_features(trips.filter(is_on_time), ["x", "y"]).select(
            "trip_id", "pickup_ts", "passengers", "features"
        )
        counts_writer = create_stream_writer(
            points, self._output, "counts", interval
        ).foreachBatch(self._count)
        quarantine_writer = create_stream_writer(
            trips.filter(~is_on_time), self._output, "not_on_time", interval
        )
        return [
            counts_writer.start(),
            quarantine_writer.format("parquet").start(f"{self._output}/not_on_time"),
        ]

    def counts(self) -> DataFrame:
        """Return the latest ``(cluster_id, hour_start, n, riders)`` counts, including incomplete hours."""
        hour_start = F.timestamp_add(
            "HOUR", F.col("hour").cast("int"), F.expr(_EPOCH)
        ).alias("hour_start")
        return _sum_counts(self._counts.read()).select(
            "cluster_id", hour_start, "n", "riders"
        )

    def not_on_time(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._output}/not_on_time")

    def _count(self, points: DataFrame, batch_id: int) -> None:
        epoch_seconds = (F.col("pickup_ts") - F.expr(_EPOCH)).cast("decimal(20, 6)")
        hour = F.floor(F.floor(epoch_seconds).cast("bigint") / 3600)
        derived_cols = {
            "hour": hour,
            "n": F.lit(1),
            "riders": F.zeroifnull("passengers"),
        }
        incoming_df = (
            assign(points, self._model)
            .withColumns(derived_cols)
            .select("trip_id", "cluster_id", *derived_cols)
        )
        existing_df = self._counted.read(before=batch_id).filter(
            build_range_filter(points.withColumns(derived_cols), "hour")
        )
        inserted_df = self._counted.write(
            batch_id, incoming_df.distinct().join(existing_df, "trip_id", "left_anti")
        )
        self._counts.write(batch_id, inserted_df)


def _sort_by_hour(trips: DataFrame) -> DataFrame:
    return trips.sortWithinPartitions("hour")


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n", "riders")]
    return counts.groupBy("cluster_id", "hour").agg(
        *sums, F.max("batch").alias("batch")
    )
