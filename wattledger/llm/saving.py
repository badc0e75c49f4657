"""Intermediate tables of one run, written to the shared checkpoint folder and removed when no longer read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.session import work_path


class SavedTables:
    """Writes DataFrames as Parquet and reads them back, which cuts their lineage.

    A lost executor then costs only the tasks it ran: the written table stays in the folder
    that all executors share (``spark.checkpoint.dir``).
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = work_path(spark, label)
        self.written: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name of its own and return the table as read from there."""
        path = f"{self.folder}/{len(self.written)}-{name}"
        df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote and that no returned result reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written[name])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def save_result(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df``, the only result that is returned, and delete all other tables of this object."""
        result = self.save(df, name)
        self.remove(*(x for x in self.written if x != name))
        return result
