"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessible to the Spark session: local, on HDFS or in an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default file system if the path has no scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, epoch_ms: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, epoch_ms, -1)
        if fs.getFileStatus(path).getModificationTime() != epoch_ms:
            raise OSError(
                f"The file system of {self} does not let modification times be set."
            )

    def delete(self) -> None:
        """Recursively delete this file or folder. Use only for scratch data created by the running job."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def delete_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
