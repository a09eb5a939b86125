"""Manage the shared directory for checkpoints, intermediate tables and outputs with no explicit path."""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pointfold.session import defaults
from pointfold.sources.files import ScratchFolder

# A table's shuffle files are no longer needed once it is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups bound writer memory and let a file of long arrays be split across tasks.
_ROW_GROUP_BYTES = 16 << 20

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _temporary_folder(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    return output or f"{shared_folder(spark).rstrip('/')}/pointfold-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that executor loss cannot change its contents."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back. The files are kept until the application ends.

    Unlike a checkpoint, it supports column pruning and has the accurate size statistics Spark needs to plan joins.
    """
    spark = df.sparkSession
    scratch_folder = ScratchFolder(spark, shared_folder(spark))
    with defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{scratch_folder.path}/rows"
        )
    materialized_df = spark.read.schema(df.schema).parquet(
        f"{scratch_folder.path}/rows"
    )
    _scratch_folders[materialized_df] = scratch_folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _scratch_folders.pop(df).remove()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="pointfold-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
