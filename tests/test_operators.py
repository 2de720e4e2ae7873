import math
import random

from pyspark.sql import functions as F

from matchlake.operators.graph import connected_components, undirected_edges
from matchlake.operators.medians import upper_medians
from matchlake.plans.cleaning import fill_with_upper_medians


def test_upper_median_of_small_columns(spark):
    df = spark.createDataFrame(
        [(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None), (float("nan"), None)],
        "x double, y double",
    )
    assert upper_medians(df, ["x", "y"]) == {"x": 3.0, "y": None}
    filled = fill_with_upper_medians(df, ["x", "y"]).collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 3.0, 4.0, 3.0, 3.0]
    assert all(r["y"] is None for r in filled)


def test_upper_median_selection_passes_match_brute_force(spark):
    rng = random.Random(7)
    cols = {
        "skewed": [rng.expovariate(0.01) ** 3 for _ in range(5000)],
        "ties": [float(rng.randint(0, 5)) for _ in range(5000)],
        "wide": [rng.uniform(-1e9, 1e9) for _ in range(5000)],
    }
    rows = list(zip(*cols.values()))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    # Tiny buckets and a tiny final sort force several histogram passes.
    got = upper_medians(df, list(cols), buckets=4, final_rows=16)
    for c, vals in cols.items():
        assert got[c] == sorted(vals)[len(vals) // 2]


def test_upper_median_with_infinite_and_extreme_values(spark):
    inf, big = float("inf"), 1.7e308
    cols = {
        "one_infinite": [inf, *map(float, range(99))],
        "both_ends": [-inf, inf, -big, big] * 5 + [float(i) for i in range(80)],
        "mostly_low": [-inf] * 60 + [1.0] * 40,
        "mostly_high": [inf] * 50 + [1.0] * 50,
    }
    df = spark.createDataFrame(list(zip(*cols.values())), ", ".join(f"{c} double" for c in cols))
    got = upper_medians(df, list(cols), buckets=4, final_rows=2)
    assert got == {c: sorted(vals)[len(vals) // 2] for c, vals in cols.items()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    names = [f"t{i:03d}" for i in range(120)]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in names:
        want[n] = min(m for m in names if find(m) == find(n))
    vertices = spark.createDataFrame([(n,) for n in names], "vertex string")
    edges = undirected_edges(spark.createDataFrame(pairs, "a string, b string"), "a", "b")
    got = {r["vertex"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == want


def test_sketches_stay_within_their_bounds(spark, small_lake):
    from matchlake import jobs

    ev = spark.read.parquet(f"{small_lake}/match_events.parquet")
    exact = {
        r["type"]: sorted(r["xs"])
        for r in ev.where(F.get("location", 0).isNotNull())
        .groupBy("type")
        .agg(F.collect_list(F.get("location", 0)).alias("xs"))
        .collect()
    }
    for r in jobs.approx_location_quantiles(spark, small_lake).collect():
        xs = exact[r["type"]]
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
    counts = {r["player_id"]: r["n"] for r in ev.where("player_id is not null").groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r["player_id"]: r["events_est"] for r in jobs.approx_heavy_hitter_players(spark, small_lake).collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.002 * total}
