"""Exact upper medians of many columns, without holding a column in one task.

The upper median of n values is the value at 0-based position floor(n/2) of
the sorted values (1, 2, 3, 4 gives 3). Spark's ``percentile_disc`` would keep
every value of a column in one aggregation buffer, so instead this runs a
selection by histograms: each pass counts the values that still compete in
``buckets`` equal-width ranges per column (a map-side combined ``groupBy``
whose result has at most ``buckets`` rows per column), keeps the one range
that holds the wanted position, and stops when that range holds one distinct
value or few enough values to sort on the driver. The driver only ever sees
histogram rows and at most ``final_rows`` values per column. Infinite values
can't be put in ranges, so they are counted first and only finite ones compete.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
FINAL_ROWS = 4096


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null, non-NaN value of the columns, as double."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in columns
            ]
        )
    )
    long = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n non-null non-NaN values and nulls (null or NaN), one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [F.count_if(ok).alias(f"{c}__n"), F.count_if(~ok | v.isNull()).alias(f"{c}__nulls")]
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__nulls").alias("nulls"),
                    )
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")


def upper_medians(
    df: DataFrame,
    columns: Sequence[str],
    buckets: int = BUCKETS,
    final_rows: int = FINAL_ROWS,
) -> dict[str, float | None]:
    """Exact upper median of each column (as float), None for a column without values."""
    spark = df.sparkSession
    long = long_values(df, columns).persist()
    finite = F.when(~F.col("value").isin(-math.inf, math.inf), F.col("value"))
    try:
        stats = {
            r["column_name"]: r
            for r in long.groupBy("column_name")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("value") == -math.inf).alias("lowest"),
                F.count_if(F.col("value") == math.inf).alias("highest"),
                F.min(finite).alias("lo"),
                F.max(finite).alias("hi"),
            )
            .collect()
        }
        result: dict[str, float | None] = {c: None for c in columns}
        # Per open column: [lo, hi] inclusive range still competing, the count of
        # values below it, and the wanted 0-based position overall.
        open_: dict[str, list] = {}
        for c in columns:
            if c not in stats:
                continue
            s = stats[c]
            want = s["n"] // 2
            if want < s["lowest"]:
                result[c] = -math.inf
            elif want >= s["n"] - s["highest"]:
                result[c] = math.inf
            else:
                open_[c] = [s["lo"], s["hi"], s["lowest"], want, s["n"] - s["lowest"] - s["highest"]]
        while open_:
            for c in list(open_):
                lo, hi, _below, _want, inside = open_[c]
                if lo == hi:
                    result[c] = lo
                    del open_[c]
            if not open_:
                break
            small = [c for c, st in open_.items() if st[4] <= final_rows]
            if small:
                _finish_by_sorting(long, small, open_, result)
            if not open_:
                break
            bounds = spark.createDataFrame(
                [(c, float(st[0]), float(st[1])) for c, st in open_.items()],
                "column_name string, lo double, hi double",
            )
            # Halves, since the width of a range can exceed the largest double.
            width = F.col("hi") / 2 - F.col("lo") / 2
            # A range too narrow to divide puts every value in bucket 0.
            share = F.coalesce(F.try_divide(F.col("value") / 2 - F.col("lo") / 2, width), F.lit(0.0))
            bucket = F.least(F.floor(share * buckets).cast("int"), F.lit(buckets - 1))
            hist = (
                long.join(F.broadcast(bounds), "column_name")
                .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
                .groupBy("column_name", bucket.alias("bucket"))
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    F.min("value").alias("vmin"),
                    F.max("value").alias("vmax"),
                )
                .collect()
            )
            by_col: dict[str, list] = {}
            for r in hist:
                by_col.setdefault(r["column_name"], []).append(r)
            stuck = []
            for c, rows in by_col.items():
                lo, hi, below, want, _inside = open_[c]
                seen = below
                for r in sorted(rows, key=lambda r: r["bucket"]):
                    if seen + r["n"] > want:
                        open_[c] = [r["vmin"], r["vmax"], seen, want, r["n"]]
                        break
                    seen += r["n"]
                if open_[c][0] == lo and open_[c][1] == hi and open_[c][0] != open_[c][1]:
                    stuck.append(c)
            if stuck:
                _finish_by_value_counts(long, stuck, open_, result)
        return result
    finally:
        long.unpersist()


def _finish_by_value_counts(long: DataFrame, cols: list[str], open_: dict, result: dict) -> None:
    """For a range too narrow to split (adjacent doubles), count each distinct value in it."""
    for c in cols:
        lo, hi, below, want, _inside = open_[c]
        counts = (
            long.where((F.col("column_name") == c) & F.col("value").between(lo, hi))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        seen = below
        for r in sorted(counts, key=lambda r: r["value"]):
            if seen + r["n"] > want:
                result[c] = r["value"]
                break
            seen += r["n"]
        del open_[c]


def _finish_by_sorting(long: DataFrame, cols: list[str], open_: dict, result: dict) -> None:
    """Collect the few values left in each column's range and pick the wanted one."""
    cond = None
    for c in cols:
        lo, hi = open_[c][0], open_[c][1]
        one = (F.col("column_name") == c) & F.col("value").between(lo, hi)
        cond = one if cond is None else cond | one
    values: dict[str, list[float]] = {c: [] for c in cols}
    for r in long.where(cond).collect():
        values[r["column_name"]].append(r["value"])
    for c in cols:
        _lo, _hi, below, want, _inside = open_[c]
        vals = sorted(values[c])
        result[c] = vals[want - below]
        del open_[c]
