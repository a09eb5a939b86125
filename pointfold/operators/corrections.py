"""A merge-on-read table of labelled trips that supports upserts and deletes.

The base trips are written once. Each batch of fixes appends only the changed rows, and reads apply
each trip's latest change over its base row. A merge therefore never rewrites the base table, and a
failed merge leaves the table unchanged. Trips and changes are sorted by ``trip_id``, so a small batch
reads only the Parquet pages covering its trips. The change log is compacted as it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.vectors import all_finite
from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.layout import build_range_filter
from pointfold.sources.files import Folder
from pointfold.sources.numbered import BatchLog
from pointfold.sources.tables import overwrite_table

_COLUMNS = ["trip_id", "x", "y", "cluster_id"]
_SCHEMA = "trip_id bigint, x double, y double, cluster_id bigint, fix_ts timestamp_ntz, fix_id bigint"


class LabelledTrips:
    """A ``(trip_id, x, y, cluster_id, fix_id)`` table at ``path``, with one row per trip that has a position.

    The latest fix by ``fix_ts``, then ``fix_id``, takes precedence. A delete is stored as a tombstone
    (a row with a null ``cluster_id``), so that a late-arriving older fix cannot restore the trip.
    """

    def __init__(self, spark: SparkSession, path: str, model: Model):
        self._spark = spark
        self._path = path
        self._model = model.require(2)
        self._changes = BatchLog(spark, f"{path}/changes", _SCHEMA, _compact_changes)

    def exists(self) -> bool:
        return bool(Folder(self._spark, self._path).names("trips/_SUCCESS"))

    def create(self, trips: DataFrame) -> None:
        """Label and store ``trips``. Rows with the same ``trip_id`` are assumed to be exact duplicates."""
        valid_trips = (
            trips.filter(all_finite("x", "y")).select("trip_id", "x", "y").distinct()
        )
        labelled = assign(
            valid_trips.withColumn("features", F.array("x", "y")), self._model
        )
        self._store_trips(labelled.select(_COLUMNS))

    def merge(self, fixes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert the fixes that are newer than the stored version, and return those changes.

        ``batch_id`` defaults to the next batch number. Passing the last one again reruns that merge.
        """
        if batch_id is None:
            batch_id = self._changes.batches()
        incoming = _get_latest_fixes(fixes, ["voided", "x", "y"])
        trips, changes = self._stored(batch_id, around=fixes)
        stored_fixes = trips.filter(F.col("fix_id").isNotNull()).unionByName(changes)
        existing = stored_fixes.join(incoming, "trip_id", "left_semi").groupBy(
            "trip_id"
        )
        updates = incoming.join(
            existing.agg(F.max(_version()).alias("known")), "trip_id", "left"
        ).filter(F.col("known").isNull() | (_version() > F.col("known")))
        position = F.when(~F.col("voided"), F.array("x", "y"))
        return self._changes.write(
            batch_id, assign(updates.withColumn("features", position), self._model)
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows or the snapshot ``before`` a batch, limited to trip ids in ``only`` if given."""
        return (
            self._latest(before, only)
            .filter(F.col("cluster_id").isNotNull())
            .select(*_COLUMNS, "fix_id")
        )

    def compact_into(self, path: str) -> LabelledTrips:
        """Write a copy with all changes applied to the base table. Use it when the change log slows reads."""
        compacted = LabelledTrips(self._spark, path, self._model)
        compacted._store_trips(self._latest(None, None))
        return compacted

    def _latest(self, before: int | None, only: DataFrame | None) -> DataFrame:
        trips, changes = self._stored(before, around=only)
        if only is not None:
            trips, changes = (
                df.join(only, "trip_id", "left_semi") for df in (trips, changes)
            )
        unchanged = trips.join(changes, "trip_id", "left_anti")
        return unchanged.unionByName(
            _get_latest_fixes(changes, ["x", "y", "cluster_id"])
        )

    def _stored(
        self, before: int | None, around: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the base trips and change log, optionally pruned to ``trip_id`` ranges covering ``around``."""
        predicate = (
            F.lit(True) if around is None else build_range_filter(around, "trip_id")
        )
        trips = self._spark.read.schema(_SCHEMA).parquet(f"{self._path}/trips")
        return trips.filter(predicate), self._changes.read(before).drop("batch").filter(
            predicate
        )

    def _store_trips(self, trips: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"{self._path} already holds labelled trips")
        overwrite_table(trips.orderBy("trip_id"), self._path, "trips")


def _compact_changes(changes: DataFrame) -> DataFrame:
    return _get_latest_fixes(changes, ["x", "y", "cluster_id", "batch"]).orderBy(
        "trip_id"
    )


def _version() -> Column:
    return F.struct("fix_ts", "fix_id")


def _get_latest_fixes(fixes: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest fix for each trip. Unlike a window, this pre-aggregates before the shuffle."""
    latest = F.max(F.struct("fix_ts", "fix_id", *columns))
    return (
        fixes.groupBy("trip_id")
        .agg(latest.alias("newest"))
        .select("trip_id", "newest.*")
    )
