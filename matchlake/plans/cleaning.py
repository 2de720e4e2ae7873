"""Gap filling of numeric columns with their exact upper medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.medians import column_profile, upper_medians

# The numeric passenger columns that are kept and filled, with their key.
PASSENGER_NUMERIC = ["age", "fare", "parch", "pclass", "sib_sp", "survived"]
PASSENGER_KEY = "passenger_id"


def column_upper_medians(df: DataFrame, columns: Sequence[str] = PASSENGER_NUMERIC) -> DataFrame:
    """Per column: values, gaps (null or NaN) and the upper median used to fill them."""
    spark: SparkSession = df.sparkSession
    medians = upper_medians(df, columns)
    profile = column_profile(df, columns)
    values = spark.createDataFrame(
        [(c, None if medians[c] is None else float(medians[c])) for c in columns],
        "column_name string, upper_median double",
    )
    return profile.join(values, "column_name").select("column_name", "n", "nulls", "upper_median")


def fill_with_upper_medians(
    df: DataFrame, columns: Sequence[str], key: str | None = None
) -> DataFrame:
    """Keep ``key`` and ``columns``; replace each null or NaN by the column's upper median.

    Columns keep their types; a column without any value stays null.
    """
    medians = upper_medians(df, columns)
    types = dict(df.dtypes)
    out = [F.col(key)] if key else []
    for c in columns:
        v = F.col(c)
        gap = v.isNull() | (F.isnan(v) if types[c] in ("double", "float") else F.lit(False))
        fill = F.lit(medians[c]).cast(types[c])
        out.append(F.when(gap, fill).otherwise(v).alias(c))
    return df.select(*out)


def clean_passenger_list(passengers: DataFrame, output_path: str) -> DataFrame:
    """Fill the six numeric passenger columns, write them as one new Parquet dataset, read it back."""
    filled = fill_with_upper_medians(passengers, PASSENGER_NUMERIC, PASSENGER_KEY)
    filled.write.mode("errorifexists").parquet(output_path)
    return passengers.sparkSession.read.parquet(output_path)
