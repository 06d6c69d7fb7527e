"""Group maxima and top-per-group with ties.

Insight groups are coarse: a quarter holds a quarter of a year's trips and
there are only a handful of quarters. A window partitioned by the group
would send each quarter to one task, so neither operator uses one:

* ``attach_group_max`` aggregates the maximum per group (hash aggregate with
  map-side partial maxima) and joins it back.
* ``top_per_group`` either joins the maxima back on group and metric, or,
  when the number of groups has no known bound, ranks within the group with
  ``rank() == 1``; Spark then runs a partial ``WindowGroupLimit`` before the
  shuffle, so only the locally tied leaders of each task are exchanged.

The maxima table has one row per group. When the caller knows an upper
bound on the number of groups (for example four quarters per listed year)
and it is under ``BROADCAST_GROUP_LIMIT`` the table is broadcast; otherwise
the join is left to adaptive execution, which still broadcasts it at run
time when it turns out small and splits skewed partitions when it does not.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of groups whose maxima are broadcast without measuring them.
BROADCAST_GROUP_LIMIT = 2_000_000


def group_maxima(df: DataFrame, keys: list[str], metric: str, out: str) -> DataFrame:
    """Highest non-NULL ``metric`` per group, one row per group that has one."""
    return (
        df.where(F.col(metric).isNotNull())
        .groupBy(*keys)
        .agg(F.max(metric).alias(out))
    )


def _renamed_maxima(df, keys, metric, out, group_bound):
    """Group maxima with the keys renamed, so joining back is not a self-join."""
    maxima = group_maxima(df, keys, metric, out).select(
        *[F.col(k).alias(f"_group_{i}") for i, k in enumerate(keys)], out
    )
    maxima = _maybe_broadcast(maxima, group_bound)
    cond = [F.col(k).eqNullSafe(F.col(f"_group_{i}")) for i, k in enumerate(keys)]
    return maxima, cond


def _maybe_broadcast(df: DataFrame, group_bound) -> DataFrame:
    if group_bound is not None and group_bound <= BROADCAST_GROUP_LIMIT:
        return F.broadcast(df)
    return df


def attach_group_max(df: DataFrame, keys: list[str], metric: str, out: str,
                     group_bound: int | None = None) -> DataFrame:
    """Every row of ``df`` with the highest non-NULL ``metric`` of its group.

    ``out`` is NULL when the group has no non-NULL value.
    """
    maxima, cond = _renamed_maxima(df, keys, metric, out, group_bound)
    return df.join(maxima, on=cond, how="left").select(*df.columns, out)


def top_per_group(df: DataFrame, keys: list[str], metric: str, out: str,
                  group_bound: int | None = None) -> DataFrame:
    """Rows whose ``metric`` equals the highest non-NULL value of their group.

    All tied rows are returned and ``out`` holds the maximum. NULL metrics
    never win, so a group with only NULLs gives no row.
    """
    candidates = df.where(F.col(metric).isNotNull())
    if group_bound is not None and group_bound <= BROADCAST_GROUP_LIMIT:
        maxima, cond = _renamed_maxima(candidates, keys, metric, out, group_bound)
        cond.append(F.col(metric) == F.col(out))
        return candidates.join(maxima, on=cond, how="inner").select(*df.columns, out)
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc())
    return (
        candidates.withColumn("_rank", F.rank().over(w))
        .where("_rank = 1")
        .drop("_rank")
        .withColumn(out, F.col(metric))
    )


def quarter_bound(years) -> int:
    """Upper bound on (year, quarter) groups among trips of ``years``."""
    return 4 * max(1, len(set(years)))


def hour_bound(years) -> int:
    """Upper bound on calendar-hour groups among trips of ``years``."""
    return 366 * 24 * max(1, len(set(years)))
