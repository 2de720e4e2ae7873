"""Every query that has reference SQL beside its code gives the same rows as DuckDB."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from matchlake import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
TABLES = ["competitions", "matches", "match_events", "passengers", "detailed_events"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, lake):
    root = f"{data_dir}/{lake}"
    df = getattr(jobs, name)(spark, root)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == rel.columns
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert got == want
