"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._claimed = False

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self) -> "Location":
        """Mark the path as owned by this instance before writing. Fails if the path exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._claimed = True
        return self

    def create_temporary_folder(self) -> None:
        """Claim and create a directory that is deleted when the application exits."""
        self.claim()
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove_claimed(self) -> None:
        """Delete the path recursively, but only if this instance claimed it."""
        if self._claimed:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)
            self._claimed = False
