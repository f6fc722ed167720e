"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def count(self, directory: str) -> int:
        """Count a directory's non-hidden entries without fetching each name from the JVM."""
        if not self.exists(directory):
            return 0
        return len(
            self._system.listStatus(self._path(directory), self._name_filter("[!._]*"))
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read(path).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Fails if the file already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories created by this application."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, scratch_dir: str) -> None:
        """Mark a directory for deletion on exit. Use only on scratch directories created by this application."""
        self._system.deleteOnExit(self._path(scratch_dir))
