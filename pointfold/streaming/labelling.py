"""Assign streaming trips to clusters using a fixed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.points import assemble_features
from pointfold.session import defaults
from pointfold.streaming.common import deduplicate_within_batches, create_stream_writer

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TripLabeller:
    """Writes ``(trip_id, cluster_id, distance)`` once for each trip with valid coordinates.

    Duplicates can arrive arbitrarily late, so no watermark can be used and the state store holds
    every trip ID seen. State is therefore kept on disk in RocksDB rather than on the heap.
    """

    def __init__(self, spark: SparkSession, output: str, model: Model):
        self._spark = spark
        self._output = output
        self._model = model.require(2)

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        points = assemble_features(trips, ["x", "y"]).select("trip_id", "features")
        deduplicated_df = deduplicate_within_batches(points, "trip_id").dropDuplicates(
            ["trip_id"]
        )
        labelled_df = assign(deduplicated_df, self._model).drop("features")
        writer = create_stream_writer(labelled_df, self._output, "labelling", interval)
        with defaults(trips.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.format("parquet").start(f"{self._output}/labelled")

    def labelled(self) -> DataFrame:
        """Return the labelled trips from all committed batches."""
        schema = "trip_id bigint, cluster_id bigint, distance double"
        return self._spark.read.schema(schema).parquet(f"{self._output}/labelled")
