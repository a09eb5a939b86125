"""Small-file I/O through the Hadoop FileSystem API, using the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._published: set[str] = set()

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._system.makeQualified(self._root).depth()

    def names(self, pattern: str = "*") -> list[str]:
        """List the paths matching the glob ``pattern``, relative to this directory."""
        statuses = self._system.globStatus(self._path_of(self._root, pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._path_of(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name`` by writing a temporary file and renaming it."""
        temp_path = self._path_of(self._root, f"_{name}.draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path_of(self._root, name)):
            raise OSError(f"could not publish {name} in {self._root.toString()}")
        self._published.add(name)

    def withdraw_all_but(self, name: str) -> None:
        """Delete the files published by this instance, except ``name``. Other files are never deleted."""
        for stale_name in self._published - {name}:
            self._system.delete(self._path_of(self._root, stale_name), False)
        self._published &= {name}


class ScratchFolder(Folder):
    """A uniquely named temporary directory, created under ``parent_dir`` and deleted on JVM exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if not self._system.mkdirs(self._root):
            raise OSError(f"could not make {self.path}")
        self._system.deleteOnExit(self._root)

    def remove(self) -> None:
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
