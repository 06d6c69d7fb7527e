"""The six trip validity rules.

Each rule is a boolean column that is NULL when an operand is NULL; a row is
valid only when every rule is true, so a NULL operand fails its rule.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest trip kept, in hours after rounding to 3 places (one minute).
MIN_DURATION_HOURS = 0.0167
# Payment types kept: card and cash.
VALID_PAYMENT_TYPES = (1, 2)


def rule_columns(hours="trip_duration_in_hour") -> dict[str, Column]:
    """Rule name to predicate, in the order the rules are reported."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return {
        "min_duration": h >= F.lit(MIN_DURATION_HOURS),
        "fare_nonnegative": F.col("fare_amount") >= F.lit(0),
        "fare_above_tip": F.col("fare_amount") > F.col("tip_amount"),
        "positive_distance": F.col("trip_distance") > F.lit(0),
        "distinct_zones": F.col("PULocationID") != F.col("DOLocationID"),
        "payment_type": F.col("payment_type").isin(*VALID_PAYMENT_TYPES),
    }


# Rule names in report order; rule_columns returns them in this order.
RULE_NAMES = [
    "min_duration",
    "fare_nonnegative",
    "fare_above_tip",
    "positive_distance",
    "distinct_zones",
    "payment_type",
]


def passes(rule: Column) -> Column:
    """True when the rule holds; NULL operands count as failing."""
    return F.coalesce(rule, F.lit(False))


def is_valid(hours="trip_duration_in_hour") -> Column:
    """True when all six rules hold."""
    return reduce(and_, [passes(r) for r in rule_columns(hours).values()])
