"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Write options that skip the _SUCCESS marker, for output whose completion is tracked separately.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Write options for compact Parquet files. Small row groups keep large files splittable.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 2**20)}


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory, or 0 if it doesn't exist."""
        entry = self._hadoop_path(self._path, name)
        return self._fs.getContentSummary(entry).getLength() if self.has(name) else 0

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f".{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class ManagedFolder(Folder):
    """A uniquely named directory that the library owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/shoptrail-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def hand_over(
        self, name: str, target_dir: str, new_name: str | None = None
    ) -> None:
        """Move a subdirectory, if present, into ``target_dir`` as ``new_name`` or a random name."""
        target_path = self._hadoop_path(target_dir, new_name or uuid.uuid4().hex)
        if self.has(name) and not self._fs.rename(
            self._hadoop_path(self._path, name), target_path
        ):
            raise OSError(f"Couldn't move {self.path}/{name} to {target_dir}.")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class CheckpointFolder(Folder):
    """The directory Spark created for a DataFrame that the library has just checkpointed."""

    def __init__(self, checkpointed_df: DataFrame):
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        super().__init__(checkpointed_df.sparkSession, path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
