"""Dropping lines that several documents share, except in the first document that holds them.

Only line hashes are shuffled. They are partitioned by range and sorted by
document and position, so each line's first occurrences stream by at its start.
The result is a bitmap per document that tells which of its lines stay; texts
are only touched when a bitmap is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHARS = 10
# A line that very many documents share is first searched in so many slices of the documents, each in a task of its own
# if need be. Slices of rarer lines lie side by side and cost nothing.
SLICES = 1 << 14

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _row_keys(docs: DataFrame) -> dict[str, Column]:
    """Names of a row: its id (null ids come last) and, should ids repeat, a hash of its text."""
    return {"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)), "_version": F.xxhash64(_text(docs))}


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, slices: int = SLICES) -> DataFrame:
    """Per document (``_id``, ``_version``): ``keep``, whose bit ``p % 64`` of word ``p / 64`` is set if line ``p`` stays.

    Words after the last line that stays are left out, and so are documents of
    which no line stays. Lines whose key has fewer than ``min_chars``
    characters always stay: their own place is their key.
    """
    lines = docs.select(_text(docs).alias("text"), *(c.alias(n) for n, c in _row_keys(docs).items()))
    lines = lines.select("_id", "_version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    lines = lines.select("_id", "_version", "place", line_key(F.col("line")).alias("key"))
    short = F.char_length("key") < min_chars
    lines = lines.select(
        "_id", "_version", "place",
        F.when(short, F.xxhash64("_id", "place", "_version")).otherwise(F.xxhash64("key")).alias("hash"),
        F.when(short, F.xxhash64("_version", "_id", "place")).otherwise(F.xxhash64(F.lit(1), "key")).alias("hash2"),
        F.pmod(F.xxhash64("_id"), F.lit(slices)).alias("slice"),
    )
    ranged = lines.repartitionByRange("hash", "hash2", "slice").sortWithinPartitions("hash", "hash2", "slice", "_id", "place")
    in_slice = Window.partitionBy("hash", "hash2", "slice").orderBy("_id")
    overall = Window.partitionBy("hash", "hash2").orderBy("_id")
    # Rank 1 goes to all lines of the first document; a slice passes on no more than those.
    first = ranged.withColumn("rank", F.rank().over(in_slice)).where("rank = 1").drop("rank", "slice")
    first = first.withColumn("rank", F.rank().over(overall)).where("rank = 1")
    words = (
        first.repartition("_id", "_version")
        .groupBy("_id", "_version", F.expr("place div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
        .groupBy("_id", "_version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last"))
    )
    dense = F.transform(F.sequence(F.lit(0), "last"), lambda word: F.coalesce(F.try_element_at("bits", word), F.lit(0).cast("bigint")))
    return words.select("_id", "_version", dense.alias("keep"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines that stay as ``text``, and the new columns ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts lines before dropping. Columns of these names, and those
    that start with an underscore and serve the join, are replaced.
    """
    joined = docs.withColumns(_row_keys(docs)).join(bitmaps, ["_id", "_version"], "left")
    text, none = _text(joined), F.array().cast("array<bigint>")
    joined = joined.withColumn("keep", F.coalesce("keep", none)).withColumn("n_lines", F.size(F.split(text, "\n", -1)).cast("bigint"))
    n_kept = F.aggregate("keep", F.lit(0).cast("bigint"), lambda total, word: total + F.bit_count(word))
    joined = joined.withColumn("n_dropped", F.col("n_lines") - n_kept)

    def stays(line: Column, place: Column) -> Column:
        word = F.get("keep", (place / 64).cast("int"))
        return F.coalesce(F.getbit(word, place % 64) == 1, F.lit(False))

    kept = F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n")
    return joined.withColumn("text", F.when(F.col("n_dropped") == 0, text).otherwise(kept)).drop("_id", "_version", "keep")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows of ``docs`` without the lines that a document of smaller doc_id has.

    Rows that share a doc_id count as one document. A null text is one empty
    line. A document may end up empty; it stays as a row.
    """
    return apply_keep_bitmaps(docs, keep_bitmaps(docs, min_chars))
