"""Rewriting many small files into few even ones that later filters can skip.

Rows are laid along a Z-order curve over several columns, so each file and each
row group covers a small range of every one of them, and their minima and maxima
let a scan pass over most data.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import fresh_work_folder

# Rows are sorted in so many pieces per file, so that no task has to sort a whole file.
PIECES_PER_FILE = 16
# Each column is cut into 2 ** CURVE_BITS ranges with about as many rows each.
CURVE_BITS = 6


def with_curve_place(df: DataFrame, columns: list[str], bits: int = CURVE_BITS) -> DataFrame:
    """``df`` with ``_place``, where a row lies on the Z-order curve over ``columns``.

    Columns count by rank, not by value, so stray values far from the others do
    not waste the curve. NULL goes first.
    """
    shares = [k / 2**bits for k in range(1, 2**bits)]
    # Texts of the values keep times free of any time zone on their way.
    cuts = df.agg(*(F.percentile_approx(c, F.lit(shares)).cast("array<string>").alias(c) for c in columns)).first()
    ranks = {f"_rank_{c}": _rank(df, c, cuts[c] or []) for c in columns}
    place = F.lit(0)
    for k, rank in enumerate(ranks):
        for bit in range(bits):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(ranks) + k))
    return df.withColumns(ranks).withColumn("_place", place).drop(*ranks)


def _rank(df: DataFrame, column: str, cuts: list[str]) -> Column:
    """How many of the ``cuts`` are not above the column's value."""
    values = F.array(*map(F.lit, cuts)).cast(T.ArrayType(df.schema[column].dataType))
    return F.size(F.filter(values, lambda cut: cut <= F.col(column)))


def lay_in_files(df: DataFrame, columns: list[str], files: int) -> list[DataFrame]:
    """``df`` in ``files`` even parts along the curve over ``columns``, each of one partition, to be written as one file.

    The rows are first sorted in smaller pieces, which are stored and then
    joined end to end, so memory does not grow with the size of a file.
    ``df`` must read stored files: the row numbers that split equal places
    evenly, however many rows share one, then stay the same if a task runs again.
    """
    spark, folder = df.sparkSession, fresh_work_folder(df.sparkSession, "compaction")
    placed = with_curve_place(df, columns).withColumn("_row", F.monotonically_increasing_id())
    sorted_rows = placed.repartitionByRange(files * PIECES_PER_FILE, "_place", "_row").sortWithinPartitions("_place", "_row")
    sorted_rows.drop("_place", "_row").write.parquet(folder)
    # Names of the pieces begin with their number along the curve.
    names = sorted(path.rsplit("/", 1)[1] for path in spark.read.schema(df.schema).parquet(folder).inputFiles())
    pieces = [spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name in names]
    ends = [k * len(pieces) // files for k in range(files + 1)]
    return [reduce(DataFrame.union, pieces[a:b]).coalesce(1) for a, b in zip(ends, ends[1:], strict=False) if a < b]
