"""The job manifest: which months to land, which years to keep, where to write.

The manifest is a small configuration table with one row per named
configuration. ``read_job_manifest`` keeps it distributed; ``job_settings``
fetches the one row of a configuration to the driver, where job parameters
belong.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MANIFEST = "h1_2020"


@dataclass(frozen=True)
class JobSettings:
    """Settings of one named configuration."""

    manifest_name: str
    base_url: str
    base_file_name: str
    months: tuple[str, ...]
    local_path: str
    mount_base_path: str
    db_table_format: str
    db_table_mode: str
    years: tuple[int, ...]
    tip_insight_table: str
    tip_staging_table: str
    speed_insight_table: str
    speed_staging_table: str


def read_manifest_json(spark, path: str) -> DataFrame:
    """Read a manifest written as (multi-line) JSON, single quotes allowed.

    Each configuration is one JSON object with the manifest fields;
    ``month_identifier_lst`` and ``var_trip_year_lst`` are arrays.
    """
    return (
        spark.read.option("multiLine", True)
        .option("allowSingleQuotes", True)
        .json(path)
    )


def read_job_manifest(manifest: DataFrame, manifest_name: str) -> DataFrame:
    """One row per listed month of the named configuration.

    ``file_prefix`` is the base file name followed by the month; ``years`` keeps
    its stored order. An unknown name gives no rows.
    """
    return (
        manifest.where(F.col("manifest_name") == F.lit(manifest_name))
        .select(
            "manifest_name",
            F.explode("month_identifier_lst").alias("month"),
            "base_file_name",
            F.col("var_trip_year_lst").alias("years"),
            "db_table_format",
            "db_table_mode",
        )
        .select(
            "manifest_name",
            "month",
            F.concat("base_file_name", "month").alias("file_prefix"),
            "years",
            "db_table_format",
            "db_table_mode",
        )
    )


def job_settings(manifest: DataFrame, manifest_name: str = DEFAULT_MANIFEST) -> JobSettings:
    """Fetch the settings of one configuration; raises if the name is unknown."""
    rows = manifest.where(F.col("manifest_name") == F.lit(manifest_name)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"manifest {manifest_name!r} not found exactly once")
    r = rows[0]
    return JobSettings(
        manifest_name=r["manifest_name"],
        base_url=r["base_url"],
        base_file_name=r["base_file_name"],
        months=tuple(r["month_identifier_lst"]),
        local_path=r["local_path"],
        mount_base_path=r["mount_base_path"],
        db_table_format=r["db_table_format"],
        db_table_mode=r["db_table_mode"],
        years=tuple(int(y) for y in r["var_trip_year_lst"]),
        tip_insight_table=r["tip_insight_table"],
        tip_staging_table=r["tip_staging_table"],
        speed_insight_table=r["speed_insight_table"],
        speed_staging_table=r["speed_staging_table"],
    )
