"""Tables partitioned by a sequence number, such as a fit iteration or a streaming batch ID."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointfold.operators.layout import create_local_df
from pointfold.sources.files import Folder
from pointfold.sources.tables import overwrite_table

_PARTS_MERGED = 8


class NumberedTable:
    """Parquet partitions at ``<path>/<partition_col>=<partition_id>`` that share one ``schema``.

    Rewriting a partition overwrites only that partition, so a retried job or batch leaves no duplicates.
    Uncommitted partitions are not read.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: str):
        self._spark = spark
        self._path = path
        self._column = partition_col
        self._schema = schema
        self._folder = Folder(spark, path)

    def write(self, partition_id: int, df: DataFrame) -> None:
        columns = StructType.fromDDL(self._schema).names
        overwrite_table(
            df.select(columns), self._path, f"{self._column}={partition_id}"
        )

    def numbers(self, before: int | None = None) -> list[int]:
        """List committed partition IDs in ascending order, optionally only those less than ``before``."""
        markers = self._folder.names(f"{self._column}=*/_SUCCESS")
        committed_ids = sorted(int(re.split("[=/]", marker)[1]) for marker in markers)
        return [
            partition_id
            for partition_id in committed_ids
            if before is None or partition_id < before
        ]

    def read(self, partition_id: int | None = None) -> DataFrame:
        """Read one partition. Defaults to the latest, or an empty DataFrame if none is committed."""
        committed_ids = self.numbers()
        if partition_id is not None and partition_id not in committed_ids:
            raise LookupError(
                f"{self._path} has no finished {self._column} {partition_id}"
            )
        return self.read_parts(
            committed_ids[-1:] if partition_id is None else [partition_id]
        )

    def read_all(self) -> DataFrame:
        return self.read_parts(self.numbers())

    def read_parts(self, partition_ids: list[int]) -> DataFrame:
        """Read the given partitions, including the partition column."""
        schema = f"{self._schema}, {self._column} int"
        if not partition_ids:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(
            *[
                f"{self._path}/{self._column}={partition_id}"
                for partition_id in partition_ids
            ]
        )


class BatchLog:
    """A log of rows appended by batches 0, 1, ..., compacted to keep the active partition count low.

    Every eighth batch is compacted with the previous seven partitions, every 64th also with the larger
    partitions before those, and so on. ``merge`` combines and sorts the rows of a partition. The active
    partitions are derived from the batch count, so a running stream never lists the table directory.
    Partitions superseded by compaction are not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._parts = NumberedTable(spark, path, "part", f"{schema}, batch int")
        self._merge = merge

    def batches(self) -> int:
        return max(self._parts.numbers(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append the next batch or overwrite the latest one, and return the stored rows for ``batch_id``."""
        rows_to_compact = self._read(
            sorted(set(_covering_parts(batch_id)) - set(_covering_parts(batch_id + 1)))
        )
        new_rows = df.withColumn("batch", F.lit(batch_id)).select(
            rows_to_compact.columns
        )
        self._parts.write(batch_id, self._merge(rows_to_compact.union(new_rows)))
        return self._read([batch_id]).filter(F.col("batch") == batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those with IDs less than ``before``, including the ``batch`` column."""
        return self._read(_covering_parts(self.batches() if before is None else before))

    def _read(self, partition_ids: list[int]) -> DataFrame:
        return self._parts.read_parts(partition_ids).drop("part")


def _covering_parts(n_batches: int) -> list[int]:
    """Return the partitions covering the first ``n_batches`` batches, each identified by its last batch ID."""
    partition_ids, batches_per_partition = [], 1
    while n_batches:
        while n_batches % (batches_per_partition * _PARTS_MERGED) == 0:
            batches_per_partition *= _PARTS_MERGED
        partition_ids.append(n_batches - 1)
        n_batches -= batches_per_partition
    return partition_ids
