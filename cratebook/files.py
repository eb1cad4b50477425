"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self._path))
            .toUri()
            .toASCIIString()
        )

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._child("."))
        ]

    def holds(self, name: str) -> bool:
        """Return whether the directory exists and contains the named entry."""
        return self._fs.exists(self._child(name))

    def modified(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._fs.createNewFile(self._child(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Raises if the path already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str, *, draft_name: str) -> None:
        """Create a text file atomically. Raises if the path already exists."""
        self.write_bytes(draft_name, text.encode())
        if self.holds(name) or not self._fs.rename(
            self._child(draft_name), self._child(name)
        ):
            raise FileExistsError(f"{self._path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
