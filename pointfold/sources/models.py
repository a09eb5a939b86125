"""Model persistence: plain tables for fitted models and checkpoints for fits in progress."""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pointfold.model import MODEL_SCHEMA, Model
from pointfold.operators.lloyd import FitState
from pointfold.sources.files import Folder
from pointfold.sources.tables import overwrite_table

_VERSION_PATTERN = re.compile(r"version-(\d{9})\.parquet")


def save_model(
    spark: SparkSession, model: Model, base_dir: str, name: str = "model"
) -> None:
    """Save ``model`` as the table ``<base_dir>/<name>``, overwriting any existing one."""
    overwrite_table(model.to_table(spark).coalesce(1), base_dir, name)


def load_model(spark: SparkSession, base_dir: str, name: str = "model") -> Model:
    """Load a model written by ``save_model``."""
    return Model.collect(spark.read.schema(MODEL_SCHEMA).parquet(f"{base_dir}/{name}"))


class ModelCheckpoint:
    """A checkpoint of the latest fit state, updated after every iteration.

    Each state is written atomically as a Parquet file with the next version number, so an
    interruption always leaves the previous state usable. The directory is a version log, not a
    table: versions from earlier runs are retained, as are this run's if ``keep_all`` is set, and
    only the highest version is current.

    ``origin`` is JSON-serializable metadata identifying the fit. It is stored with every state, and
    loading a state with mismatched metadata raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: Mapping | None = None,
        keep_all: bool = False,
    ):
        self._path = path
        self._folder = Folder(spark, path)
        self._origin = dict(origin or {})
        self._keep_all = keep_all
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._folder.names()))
        self._version = max((int(match[1]) for match in matches), default=0)

    def exists(self) -> bool:
        return self._version > 0

    def stored_origin(self) -> dict:
        return json.loads(
            (self._read(self._version).schema.metadata or {}).get(b"origin", "{}")
        )

    def load(self) -> FitState:
        """Validate the stored ``origin`` and load the latest committed state."""
        stored_origin = self.stored_origin()
        if mismatched_keys := [
            key
            for key, value in self._origin.items()
            if stored_origin.get(key) != value
        ]:
            raise ValueError(
                f"{self._path} holds a fit that differs in {', '.join(mismatched_keys)}"
            )
        return FitState.from_arrow(self._read(self._version))

    def trail(self) -> list[FitState]:
        """Return the latest fit's history, including its initial state. The fit must have used ``keep_all``."""
        first_version = self._version - self.load().iterations
        return [
            FitState.from_arrow(self._read(version))
            for version in range(first_version, self._version + 1)
        ]

    def replace(self, state: Model | FitState) -> None:
        buffer = pa.BufferOutputStream()
        file_name = _version_file_name(self._version + 1)
        table = FitState.starting_at(state).to_arrow()
        pq.write_table(
            table.replace_schema_metadata({"origin": json.dumps(self._origin)}), buffer
        )
        self._folder.publish(file_name, buffer.getvalue().to_pybytes())
        self._version += 1
        if not self._keep_all:
            self._folder.withdraw_all_but(file_name)

    def _read(self, version: int) -> pa.Table:
        return pq.read_table(
            pa.BufferReader(self._folder.read(_version_file_name(version)))
        )


def _version_file_name(version: int) -> str:
    return f"version-{version:09d}.parquet"
