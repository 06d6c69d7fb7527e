"""Working out column types from delivered CSV values.

Types of a column's values fold into the narrowest common one by a minimum and a
maximum, which tasks compute for their own lines before anything is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schemas import FEED_HEADER, RAW_FIELDS
from ridelake.sources import feeds

# Numbers widen from one to the next; a time fits no number and the other way round.
_INT, _BIGINT, _DOUBLE, _TIME, _TEXT = range(5)
TYPE_NAMES = ("int", "bigint", "double", "timestamp", "string")


def narrowest_type(value: Column) -> Column:
    """Number of the first type that fits ``value``, an index into ``TYPE_NAMES``; NULL for NULL."""
    digits = value.rlike(feeds.INTEGER_PATTERN)
    return (
        F.when(value.isNull(), None)
        .when(digits & value.try_cast("int").isNotNull(), _INT)
        .when(digits & value.try_cast("bigint").isNotNull(), _BIGINT)
        .when(value.rlike(feeds.DECIMAL_PATTERN), _DOUBLE)
        .when(feeds.parse_time(value).isNotNull(), _TIME)
        .otherwise(_TEXT)
    )


def _breaks_schema(position: Column, fits: Column) -> Column:
    """Whether the landing refuses a value that fits no narrower type than ``fits`` in the column at ``position``."""

    def columns(kind: type) -> list[int]:
        return [k for k, (_, dtype) in enumerate(RAW_FIELDS, 1) if isinstance(dtype, kind)]

    return (
        (position.isin(columns(T.IntegerType)) & (fits != _INT))
        | (position.isin(columns(T.DoubleType)) & (fits > _DOUBLE))
        | (position.isin(columns(T.TimestampNTZType)) & (fits != _TIME))
    )


def infer_feed_schema(lines: DataFrame) -> DataFrame:
    """Per feed column: type of all its values, share of NULLs, and number and first place of values that break the schema.

    Blank lines, headers and lines with another number of fields don't count.
    """
    text = feeds.strip_carriage_return("line")
    records = lines.select("file_name", "line_number", text.alias("text")).where((F.col("text") != "") & (F.col("text") != FEED_HEADER))
    records = records.select("file_name", "line_number", F.split("text", ",", -1).alias("fields")).where(F.size("fields") == len(RAW_FIELDS))
    values = records.select("file_name", "line_number", F.posexplode("fields").alias("position", "field"))
    # Exploding once more keeps the cleaned value from being computed anew for every test below.
    values = values.select("file_name", "line_number", (F.col("position") + 1).alias("position"), F.explode(F.array(feeds.clean_field(F.col("field")))).alias("value"))
    values = values.select("file_name", "line_number", "position", F.explode(F.array(narrowest_type(F.col("value")))).alias("fits"))
    breaks = F.coalesce(_breaks_schema(F.col("position"), F.col("fits")), F.lit(False))
    by_file = values.groupBy("position", "file_name").agg(
        F.count("*").alias("records"), F.count("fits").alias("present"), F.min("fits").alias("least"), F.max("fits").alias("most"),
        F.count_if(breaks).alias("misfits"), F.min(F.when(breaks, F.col("line_number"))).alias("line"),
    )
    first = F.min(F.when(F.col("misfits") > 0, F.struct("file_name", "line")))
    folded = by_file.groupBy("position").agg(
        F.sum("records").alias("records"), F.sum("present").alias("present"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.sum("misfits").alias("misfits"), first.alias("first"),
    )
    mixed = (F.col("most") == _TIME) & (F.col("least") != _TIME)
    number = F.when(F.col("most").isNull() | mixed, _TEXT).otherwise(F.col("most"))
    names = F.array(*map(F.lit, TYPE_NAMES))
    columns = F.array(*(F.struct(F.lit(k).alias("position"), F.lit(name).alias("column_name")) for k, (name, _) in enumerate(RAW_FIELDS, 1)))
    return lines.sparkSession.range(1).select(F.inline(columns)).join(folded, "position", "left").select(
        "position", "column_name", F.get(names, number).alias("inferred_type"),
        ((F.col("records") - F.col("present")) / F.col("records")).alias("null_share"),
        F.coalesce("misfits", F.lit(0)).cast("bigint").alias("misfits"),
        F.col("first.file_name").alias("misfit_file"), F.col("first.line").alias("misfit_line"),
    )
