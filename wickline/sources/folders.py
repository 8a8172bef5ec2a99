"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._files.makeQualified(self._location).getName()

    def sibling(self, name: str) -> "Folder":
        parent = self._files.makeQualified(self._location).getParent()
        return Folder(self._spark, f"{parent.toString().rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self, pattern: str) -> list[str]:
        """List the sorted names of direct children matching a glob; empty for a missing folder."""
        if not self._files.isDirectory(self._location):
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._files.listStatus(self._location, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def count_entries(self) -> int:
        return len(self._files.listStatus(self._location))

    def holds_file(self, suffix: str) -> bool:
        """Check whether the path is, or recursively contains, a non-hidden file with `suffix`."""
        if not self._files.isDirectory(self._location):
            return self.path.endswith(suffix) and self.exists()
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return any(
            self.child(name).holds_file(suffix) for name in names if name[0] not in "._"
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"{self.path} cannot be renamed to {target.path}")

    def copy_to(self, target: "Folder") -> None:
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        hadoop_conf = self._files.getConf()
        copy(
            self._files,
            self._location,
            target._files,
            target._location,
            False,
            hadoop_conf,
        )

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a file at this path, which must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self.child(name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A folder created on construction and deleted on application exit; it must not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
