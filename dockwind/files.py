"""Basic file operations on any file system that Spark supports."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for programs that do not share Spark's defaults."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def depth(self, directory: str) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._system.makeQualified(self._path(directory)).depth()

    def names(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories created by the current job."""
        self._system.delete(self._path(directory), True)
