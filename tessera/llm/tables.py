"""Reading corpus tables, and writing intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import configure, table_path, work_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


class Stored:
    """``df`` written once under the shared checkpoint folder and read back through ``rows``.

    Later steps then survive lost executors and do not compute ``df`` again. :meth:`remove` frees the
    disk once every step that reads ``rows`` has itself been written.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        self._spark, self._path = df.sparkSession, work_path(df.sparkSession, name)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


class Steps:
    """Tables that the steps of one job store for one another, removed together once no step reads them any more."""

    def __init__(self) -> None:
        self._stored: list[Stored] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        self._stored.append(Stored(df, name))
        return self._stored[-1].rows

    def remove(self) -> None:
        while self._stored:
            self._stored.pop().remove()


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of a :class:`Stored` table that stays, as lazy results may read it at any time.

    The cluster's clean-up of the checkpoint folder removes it.
    """
    return Stored(df, name).rows


def row_key(*columns: str) -> F.Column:
    """A 64-bit key made from a row's content: equal rows share it, under any partitioning."""
    return F.xxhash64(*columns)
