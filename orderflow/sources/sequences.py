"""Keys that are never given out twice, also after the rows that held them are gone.

The highest key of a table falls when its last rows are deleted, and keys counted on from there would name new rows as old ones. A sequence
remembers what was given out instead: keys are reserved in blocks, and each taken block is an empty file named by its number. Creating a file
that must not exist yet is atomic on HDFS and local disks, so of two jobs that want a block only one gets it. A job that fails leaves a gap.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class KeySequence:
    """The sequence kept in ``folder``, in shared storage; block ``n`` holds the ``size`` keys above ``n * size``."""

    def __init__(self, spark: SparkSession, folder: str, size: int = 10_000):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.folder, self.size = f"{folder}/blocks-of-{size}", size
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path(self.folder))

    def _taken(self) -> int:
        """The number of the last taken block, or -1."""
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(self.folder))]
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _take(self, block: int) -> bool:
        place = self._path(self.folder, str(block))
        try:
            return self._files.createNewFile(place)
        except Py4JJavaError:
            if self._files.exists(place):  # another job was faster
                return False
            raise

    def reserve(self, count: int, above: int = 0) -> int:
        """Reserve ``count`` successive keys that were never reserved and are larger than ``above``; returns the number before the first."""
        blocks = max(1, -(-count // self.size))
        first = max(self._taken() + 1, -(-above // self.size))
        block = first
        while block < first + blocks:
            if not self._take(block):
                first = block + 1  # begin again behind the other job's block
            block += 1
        return first * self.size
