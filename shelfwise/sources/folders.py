"""A thin wrapper around the Hadoop FileSystem API for any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that Spark resolves it to."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size of a single file in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names of the directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        # Fetch the whole listing as one string to avoid several Py4J calls per entry.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return (
            sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])
            if listing
            else []
        )

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, and the directory if needed; fail if the file exists."""
        self._file_system.create(self._hadoop.Path(self._path, name), False).close()
