"""Exact deduplication against an index of every text seen so far.

The index is a table of text digests, bucketed and sorted by digest, that stays
between deliveries. A new delivery is reduced to its distinct digests; a
sort-merge anti-join, for which the index is not shuffled, finds those that the
index lacks, and only they are appended. Texts themselves are read once, to
take their digests.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables
from ridelake.sources.lake import subfolders

# A digest held by more than one in so many rows is joined by broadcast; there are at most as many such digests.
HEAVY_SHARE = 10_000

_LAST_ID = (1 << 63) - 1


def normalised_text(text: Column) -> Column:
    """The text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """The index in ``folder``: per text seen its ``digest``, the ``keep_id`` that stays and the ``delivery`` that brought it.

    A new index gets as many buckets as the session has shuffle partitions,
    unless ``buckets`` says otherwise; an index that exists keeps its own.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        found = [x for x in subfolders(spark, folder) if x.startswith("buckets-")]
        buckets = int(found[0].removeprefix("buckets-")) if found else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{folder.rstrip('/')}/buckets-{buckets}"
        self.spark, self.buckets, self.name = spark, buckets, "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_missing(self, groups: DataFrame, delivery: str) -> None:
        """Add the digests of ``groups`` (digest, keep_id) that the index lacks."""
        missing = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        missing.select("digest", "keep_id", F.lit(delivery).alias("delivery")).repartition(self.buckets, "digest").write.insertInto(self.name)


def drop_known_texts(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256; the index then knows all its texts.

    Texts are equal if they are after normalising. A text stays in the delivery
    that brought it first, there in the row of smallest doc_id (of equal or
    repeated rows, one), whose id is ``keep_id``. ``group_size`` counts the rows
    of this delivery with that text. Rows without an id come after all others.
    A delivery that was stopped can be given again under its name: its own
    entries don't count as known. Other columns are ignored.
    """
    tables = WorkTables(docs.sparkSession, "digests")
    digest = F.unhex(F.sha2(normalised_text(F.col("text")), 256))
    # Written once, so that the row numbers hold for every later use.
    rows = tables.keep(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "rows")
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("order"), "row", "doc_id"))
    groups = rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
    groups = tables.keep(groups.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"), "groups")
    index.append_missing(groups, delivery)

    known = index.entries().hint("merge").withColumnRenamed("keep_id", "known_id")
    own = F.col("delivery") == delivery
    decided = groups.join(known, "digest").select(
        "digest", F.when(own, F.col("keep_id")).otherwise(F.col("known_id")).alias("keep_id"), F.when(own, F.col("keep_row")).alias("keep_row"), "group_size",
    )
    decided = tables.keep(decided, "decided")
    heavy = F.col("group_size") * HEAVY_SHARE > rows.count()
    # Rows of heavy digests find their group here and get a key of their own, so that none gathers in one task below.
    marked = rows.join(F.broadcast(decided.where(heavy).select("digest", F.struct("keep_id", "keep_row", "group_size").alias("heavy"))), "digest", "left")
    marked = marked.withColumn("key", F.when(F.col("heavy").isNull(), F.col("digest")).otherwise(F.col("row").cast("string").cast("binary")))
    light = decided.where(~heavy).select(F.col("digest").alias("key"), F.struct("keep_id", "keep_row", "group_size").alias("light"))
    group = F.coalesce("heavy", "light")
    return marked.join(light, "key", "left").select(
        "doc_id", group["keep_id"].alias("keep_id"), group["group_size"].alias("group_size"),
        F.coalesce(F.col("row") == group["keep_row"], F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
