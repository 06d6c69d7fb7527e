"""Reading a folder of CSV files as numbered lines.

Large files are read in several blocks at once. A line's number is the count
of lines in its file's earlier blocks plus its place in its own block.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

# Blocks whose line counts are sent to every task (about 100 MB); that is over 100 TB of files in blocks of 128 MB.
BROADCAST_BLOCKS = 1_000_000


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names (``file_name``) of the files in ``folder``, without reading them."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("_metadata.file_name").alias("file_name"))


def numbered_lines(spark: SparkSession, paths: list[str], work_path: str) -> DataFrame:
    """Lines of the files as ``file_name``, ``line_number`` (from 1) and ``line``.

    Only a line feed ends a line. The lines are first written to ``work_path``
    (new, on shared storage), which fixes how files were cut into blocks: a
    second read of the files may cut them elsewhere.
    """
    # Within a task the ids follow the order of reading, so they order the lines of a block.
    spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(work_path)
    lines = spark.read.parquet(work_path)
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    if offsets.count() <= BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)  # so that no line is shuffled
    number = F.col("lines_before") + F.col("place") - F.col("first_place") + 1
    return lines.join(offsets, ["file_name", "block"]).select("file_name", number.alias("line_number"), "line")
