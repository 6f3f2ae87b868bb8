"""File operations on the store the cluster shares (local disk, HDFS or an object store), through Spark's own Hadoop
client, so the driver reaches table manifests and scratch folders exactly where the executors read and write data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Store:
    """Hadoop FileSystem calls for paths given as plain folders or URIs (file:, hdfs:, s3a:, ...)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._resolve(path)
        return bool(fs.exists(jpath))

    def is_file(self, path: str) -> bool:
        fs, jpath = self._resolve(path)
        return bool(fs.isFile(jpath))

    def mkdirs(self, path: str) -> None:
        fs, jpath = self._resolve(path)
        fs.mkdirs(jpath)

    def listing(self, path: str) -> list[tuple[str, int]]:
        """(name, modification time in ms) of the entries of a folder, by name; empty when it does not exist."""
        fs, jpath = self._resolve(path)
        if not fs.exists(jpath):
            return []
        entries = [(status.getPath().getName(), int(status.getModificationTime())) for status in fs.listStatus(jpath)]
        return sorted(entries)

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files in a folder."""
        fs, jpath = self._resolve(path)
        return int(fs.getContentSummary(jpath).getLength())

    def read_text(self, path: str) -> str:
        fs, jpath = self._resolve(path)
        stream = fs.open(jpath)
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def create_text(self, path: str, text: str) -> None:
        """Write a new file; fails when the file already exists."""
        fs, jpath = self._resolve(path)
        out = fs.create(jpath, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def rename(self, source: str, dest: str) -> bool:
        """Move a file to a name that must not exist yet; False when the destination is taken."""
        fs, src = self._resolve(source)
        _, dst = self._resolve(dest)
        if fs.exists(dst):
            return False
        return bool(fs.rename(src, dst))

    def delete_folder(self, path: str) -> None:
        """Delete a folder with all it holds; only for folders the caller made itself."""
        fs, jpath = self._resolve(path)
        fs.delete(jpath, True)

    def delete(self, path: str) -> None:
        fs, jpath = self._resolve(path)
        fs.delete(jpath, False)
