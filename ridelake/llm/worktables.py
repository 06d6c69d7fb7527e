"""Intermediate tables of a job, kept in the shared work folder."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import fresh_work_folder


class WorkTables:
    """Tables in a new folder of their own; keeping one cuts its lineage and survives lost executors."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, fresh_work_folder(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")
