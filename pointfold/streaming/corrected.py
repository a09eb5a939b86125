"""Incrementally update cluster sizes and means from a stream of trip corrections."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.model import Model
from pointfold.operators.corrections import LabelledTrips
from pointfold.sources.numbered import NumberedTable
from pointfold.streaming.common import create_stream_writer

_TOTALS_SCHEMA = (
    "cluster_id bigint, n bigint, mean_x double, mean_y double, turnover double"
)

# Floating-point cancellation has lost too much precision once the total magnitude added to and
# subtracted from a cluster's sums exceeds their current magnitude by this factor.
_MAX_CANCELLATION_RATIO = 1e4


class CorrectedCentroids:
    """Merges each batch of corrections into the labelled trips and applies the deltas to the cluster totals.

    Batches are idempotent: each reads only the output of earlier batches and writes only its own
    partitions, so a retry after a failure cannot apply a correction twice.
    """

    def __init__(self, spark: SparkSession, output: str, model: Model):
        self._output = output
        self.trips = LabelledTrips(spark, f"{output}/labelled", model)
        self._totals = NumberedTable(
            spark, f"{output}/centroids", "batches_done", _TOTALS_SCHEMA
        )

    def start(
        self, trips: DataFrame, corrections: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing the ``corrections`` stream. The ``trips`` table is read only on the first run."""
        if not self.trips.exists():
            self.trips.create(trips)
        if not self._totals.numbers():
            self._recount(0)
        return (
            create_stream_writer(corrections, self._output, "corrections", interval)
            .foreachBatch(self.apply)
            .start()
        )

    def centroids(self) -> DataFrame:
        """Return ``(cluster_id, n, mean_x, mean_y)`` for non-empty clusters as of the latest batch."""
        return (
            self._totals.read()
            .filter(F.col("n") > 0)
            .select("cluster_id", "n", "mean_x", "mean_y")
        )

    def apply(self, corrections: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of corrections. Batch IDs start at 0."""
        changes = self.trips.merge(corrections, batch_id)
        old_points = self.trips.read(before=batch_id, only=changes.select("trip_id"))
        new_points = changes.filter(F.col("cluster_id").isNotNull())
        previous_totals = self._totals.read(batch_id).drop("batches_done")
        partial_totals = previous_totals.unionByName(
            _as_totals(new_points, +1)
        ).unionByName(_as_totals(old_points, -1))
        self._totals.write(batch_id + 1, _merge_totals(partial_totals))
        if not all(
            map(
                _is_numerically_stable,
                self._totals.read_parts([batch_id + 1]).collect(),
            )
        ):
            self._recount(batch_id + 1)

    def _recount(self, batches_done: int) -> None:
        points = self.trips.read(before=batches_done)
        self._totals.write(batches_done, _merge_totals(_as_totals(points, +1)))


def _as_totals(points: DataFrame, sign: int) -> DataFrame:
    means = [F.col(axis).alias(f"mean_{axis}") for axis in "xy"]
    magnitude = (F.abs("x") + F.abs("y")).alias("turnover")
    return points.select("cluster_id", F.lit(sign).alias("n"), *means, magnitude)


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    n = F.sum("n")
    means = [
        F.try_divide(F.sum(F.col("n") * F.col(name)), n).alias(name)
        for name in ("mean_x", "mean_y")
    ]
    total_magnitude = F.when(n > 0, F.sum("turnover")).alias("turnover")
    return partial_totals.groupBy("cluster_id").agg(
        n.alias("n"), *means, total_magnitude
    )


def _is_numerically_stable(cluster: Row) -> bool:
    if cluster.n == 0:
        return True
    return cluster.turnover <= _MAX_CANCELLATION_RATIO * cluster.n * (
        abs(cluster.mean_x) + abs(cluster.mean_y)
    )
