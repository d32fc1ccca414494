"""Read and write small text files on any file system that Spark supports."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._spark = spark
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Find the highest entry number by binary search, avoiding a listing. Numbers must be consecutive from 1."""
        upper_bound = 1
        while self.exists(format_name(upper_bound)):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self.exists(format_name(n)),
            )
            - 1
        )

    def listing_digest(self) -> str:
        """Fingerprint this file or folder from metadata only, to detect added, removed or rewritten files."""
        status = self._files.getFileStatus(self._path_class(self.uri))
        if status.isFile():
            return f"{status.getLen()} bytes at {status.getModificationTime()}"
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.uri)
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, subfolder: str, name: str, text: str) -> bool:
        """Atomically create ``subfolder/name`` containing ``text``, unless another writer has already created it.

        The file is written to a staging folder, which is then renamed. A rename never replaces a non-empty
        folder, so reading the file back confirms which writer succeeded.
        """
        staging_dir = f"{subfolder}.{uuid.uuid4().hex}.pending"
        stream = self._files.create(self._path(f"{staging_dir}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        renamed = not self.exists(subfolder) and self._files.rename(
            self._path(staging_dir), self._path(subfolder)
        )
        return renamed and self.read_text(f"{subfolder}/{name}") == text

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
