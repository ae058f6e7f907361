"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, raising an error if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "StoragePath") -> bool:
        """Rename the file unless ``target`` already exists, and return whether the rename succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the path recursively. Only ``scratch`` calls this, on the intermediate tables it tracks."""
        self._files.delete(self._path, True)
