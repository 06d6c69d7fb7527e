"""Writing results: catalog tables, Parquet folders, row stores over JDBC.

None of these overwrite a path or table the caller did not name for that
purpose; publishing lake tables atomically is the job of ``ridelake.sources.lake``.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import RAW_WITH_SOURCE_SCHEMA


def save_table_guarded(df: DataFrame, table_name: str | None, table_format: str, table_mode: str,
                       persist: bool = True) -> None:
    """Save ``df`` as catalog table ``table_name``; refuse a blank name or no rows.

    The emptiness probe and the write are two actions, so the (small)
    insight result is persisted around them instead of being computed twice.
    Both checks run before anything is written, leaving an existing table
    untouched on refusal.
    """
    if table_name is None or not str(table_name).strip():
        raise ValueError("no table name given for the insight result")
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            raise ValueError(f"nothing to save: the result for {table_name!r} has no rows")
        df.write.format(table_format).mode(table_mode).saveAsTable(table_name)
    finally:
        if persist:
            df.unpersist()


def write_parquet(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write ``df`` to a new Parquet folder, letting adaptive execution size the files.

    A ``rebalance`` hint evens out file sizes without capping the write's
    parallelism the way ``coalesce(n)`` would.
    """
    writer = df.hint("rebalance").write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def read_csv_feed(spark: SparkSession, paths, infer_schema: bool = False) -> DataFrame:
    """Read monthly CSV files with a header into raw trip rows plus ``source_file``.

    The raw schema is declared rather than inferred (inference costs a full
    extra pass); ``infer_schema=True`` is available for exploring new feeds.
    Lines that do not fit the schema become NULL fields (``PERMISSIVE``).
    """
    from pyspark.sql import functions as F

    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_WITH_SOURCE_SCHEMA.fields[:-1])
        )
    df = reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def export_to_row_store(df: DataFrame, url: str, table: str, column_types: dict[str, str] | None = None,
                        batch_size: int = 10_000, properties: dict | None = None,
                        num_partitions: int | None = None) -> None:
    """Append rows to a JDBC table in batches from the executors.

    ``column_types`` declares column types (for example ``VARCHAR(1)``) used
    when the table is created. ``num_partitions`` caps concurrent
    connections so the row store is not overwhelmed.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", int(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", int(num_partitions))
    if column_types:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items())
        )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_row_store(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A JDBC table as a DataFrame; later filters and selections are pushed to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
