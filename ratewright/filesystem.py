"""File and directory operations via the Hadoop FileSystem API, for any path Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> set[str]:
        """Return the full paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or ()
        return {status.getPath().toString() for status in matches}

    def file_sizes(self) -> dict[str, int]:
        """Return sizes in bytes by file name for this file or directory, skipping hidden files."""
        files = (
            status for status in self._system.listStatus(self._path) if status.isFile()
        )
        sizes = {status.getPath().getName(): status.getLen() for status in files}
        return {
            name: sizes[name]
            for name in sorted(sizes)
            if not name.startswith(("_", "."))
        }

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def create(self, text: str) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self.path} to {target.path}")


class OwnedDirectory(Location):
    """A directory created by this process, and therefore the only kind it may delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
