"""Access to small control files on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

# The Parquet codec for feed data. It compresses payloads much better than Spark's default.
FEED_CODEC = "zstd"


class SharedPath:
    """A path on a Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Recursively list file sizes under this directory, keyed by relative path."""
        prefix = self.absolute().rstrip("/") + "/"
        sizes = {}
        entries = self._fs.listFiles(self._path, True)
        while entries.hasNext():
            entry = entries.next()
            sizes[entry.getPath().toUri().getPath().removeprefix(prefix)] = (
                entry.getLen()
            )
        return sizes

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = SharedPath(self.spark, f"{self.location}.{uuid4().hex}.draft")
        temp_path.write_text(text)
        temp_path.rename(self)
