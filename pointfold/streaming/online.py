"""Streaming k-means over trips, with one centre update per day and exponential weight decay."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.model import Model, to_arrow_vectors
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import cluster_totals
from pointfold.operators.points import assemble_features
from pointfold.sources.numbered import BatchLog, NumberedTable
from pointfold.streaming.common import create_stream_writer

_QUARANTINE_SCHEMA = "trip_id bigint, upload_ts timestamp_ntz, features array<double>"
_DAILY_STATE_SCHEMA = (
    "upload_date date, cluster_id bigint, m bigint, center array<double>, weight double, "
    "total array<double>, old_center array<double>, old_weight double"
)


@dataclass(frozen=True, eq=False)
class _DayState:
    """Start-of-day centres and decayed weights, plus the day's running per-cluster counts and sums."""

    number: int
    old_centres: np.ndarray
    old_weights: np.ndarray
    members: np.ndarray
    totals: np.ndarray

    @classmethod
    def opening(
        cls, epoch_day: int, centres: np.ndarray, weights: np.ndarray
    ) -> _DayState:
        return cls(
            epoch_day, centres, weights, np.zeros(len(centres)), np.zeros_like(centres)
        )

    @property
    def weights(self) -> np.ndarray:
        return self.old_weights + self.members

    @property
    def centres(self) -> np.ndarray:
        weighted_sums = self.old_centres * self.old_weights[:, None] + self.totals
        has_members = self.members[:, None] > 0
        return np.divide(
            weighted_sums,
            self.weights[:, None],
            out=self.old_centres.copy(),
            where=has_members,
        )

    def with_points_of(self, blocks: PointBlocks) -> _DayState:
        epoch_day, centres = self.number, self.old_centres

        def compute_block_totals(block: Block) -> dict[int, np.ndarray]:
            points = block.matrix()
            labels, _ = EUCLIDEAN.rank(points, centres)
            return {
                epoch_day: cluster_totals(
                    EUCLIDEAN, points, labels, block.weights, len(centres)
                )
            }

        batch_totals = blocks.total(compute_block_totals, group=epoch_day)[
            epoch_day
        ].reshape(len(centres), -1)
        return replace(
            self,
            members=self.members + batch_totals[:, 0],
            totals=self.totals + batch_totals[:, 2:],
        )


class OnlineKMeans:
    """Updates a k-means model per calendar day from a stream ordered by ``upload_ts``.

    Each day's points are assigned to the start-of-day centres. Every weight is then multiplied by
    ``decay``, and each centre is updated to the weighted mean of itself and its new members.
    The latest day's state carries across micro-batches, so results do not depend on batch boundaries.
    Late trips, whose day has already been finalised, are quarantined in ``out_of_order``.
    """

    def __init__(
        self, spark: SparkSession, output: str, model: Model, decay: float = 0.5
    ):
        self._spark = spark
        self._output = output
        self._model = model.require(2)
        self._decay = decay
        self._days = BatchLog(
            spark, f"{output}/models", _DAILY_STATE_SCHEMA, _latest_daily_centres
        )
        self.out_of_order = NumberedTable(
            spark, f"{output}/out_of_order", "batch", _QUARANTINE_SCHEMA
        )

    def start(self, trips_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        input_df = trips_df.select("trip_id", "upload_ts", "x", "y")
        return (
            create_stream_writer(input_df, self._output, "online", interval)
            .foreachBatch(self.apply)
            .start()
        )

    def models(self) -> DataFrame:
        """Return the model after each day as ``(upload_date, cluster_id, m, center, weight)``."""
        return _latest_daily_centres(self._days.read()).select(
            "upload_date", "cluster_id", "m", "center", "weight"
        )

    def apply(self, trips_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retries are idempotent because state is read only from earlier batches."""
        points_df = assemble_features(trips_df, ["x", "y"]).withColumn(
            "day", F.unix_date(F.to_date("upload_ts"))
        )
        state, state_tables = self._open_day(batch_id), []
        with PointBlocks.pack(points_df, group="day") as blocks:
            epoch_days = sorted(blocks.sizes)
            if state and epoch_days and epoch_days[0] < state.number:
                self.out_of_order.write(
                    batch_id, points_df.filter(F.col("day") < state.number)
                )
                epoch_days = [
                    epoch_day for epoch_day in epoch_days if epoch_day >= state.number
                ]
            for epoch_day in epoch_days:
                state = self._day_for(epoch_day, state).with_points_of(blocks)
                state_tables.append(self._to_arrow(state))
        if state_tables:
            self._days.write(
                batch_id, self._spark.createDataFrame(pa.concat_tables(state_tables))
            )
        else:
            self._days.write(
                batch_id, create_local_df(self._spark, [], _DAILY_STATE_SCHEMA)
            )

    def _day_for(self, epoch_day: int, previous_state: _DayState | None) -> _DayState:
        if previous_state is None:
            return _DayState.opening(
                epoch_day, self._model.centres, self._model.counts * self._decay
            )
        if previous_state.number == epoch_day:
            return previous_state
        return _DayState.opening(
            epoch_day, previous_state.centres, previous_state.weights * self._decay
        )

    def _open_day(self, batch_id: int) -> _DayState | None:
        state_df = self._days.read(before=batch_id).withColumn(
            "number", F.unix_date("upload_date")
        )
        if not (
            rows := state_df.orderBy(
                F.desc("number"), F.desc("batch"), "cluster_id"
            ).take(self._model.k)
        ):
            return None
        columns = ("old_center", "old_weight", "m", "total")
        return _DayState(
            rows[0].number,
            *(np.array([row[column] for row in rows], float) for column in columns),
        )

    def _to_arrow(self, state: _DayState) -> pa.Table:
        return pa.table(
            {
                "upload_date": pa.array([state.number] * self._model.k, pa.date32()),
                "cluster_id": self._model.ids,
                "m": state.members.astype(np.int64),
                "center": to_arrow_vectors(state.centres),
                "weight": state.weights,
                "total": to_arrow_vectors(state.totals),
                "old_center": to_arrow_vectors(state.old_centres),
                "old_weight": state.old_weights,
            }
        )


def _latest_daily_centres(days: DataFrame) -> DataFrame:
    """Return the record from the latest batch for each ``(upload_date, cluster_id)``."""
    latest = F.max_by(F.struct(*days.columns), "batch").alias("latest")
    return days.groupBy("upload_date", "cluster_id").agg(latest).select("latest.*")
