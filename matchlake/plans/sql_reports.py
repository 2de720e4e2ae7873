"""Analysts' SQL over the landed feeds, each result published as a dataset.

Reports run in a session of their own. Temporary views belong to a session, so
the feeds can be given the names the reports use without touching tables or
views of the same names that the caller has, and nothing is left behind,
whether or not a report fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

DISTINCT_NAMES = {
    "stadium": "SELECT DISTINCT stadium FROM Matches",
    "referee": "SELECT DISTINCT referee FROM Matches",
    "manager": "SELECT DISTINCT home_managers FROM Matches",
    "player": "SELECT DISTINCT player_id, player FROM events",
}


def run_sql_reports(
    spark: SparkSession,
    views: Mapping[str, Callable[[SparkSession], DataFrame]],
    reports: Mapping[str, str],
    out_path: str,
) -> DataFrame:
    """Write each report's result under ``out_path`` by its name; returns the rows of each.

    ``views`` maps the names that reports may read, in any letter case, to
    readers of their rows. The caller's time zone and number of shuffle partitions apply.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for name, read in views.items():
        read(own).createOrReplaceTempView(name)
    counts = []
    for name, query in reports.items():
        folder = f"{out_path.rstrip('/')}/{quote(name, safe='')}"
        own.sql(query).write.mode("errorifexists").parquet(folder)
        counts.append((name, spark.read.parquet(folder).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")
