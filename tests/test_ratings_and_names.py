import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.operators.dedupe import latest_deliveries
from matchlake.plans import audits
from matchlake.sources import feeds


def test_elo_matches_a_sequential_replay(spark, small_lake):
    m = latest_deliveries(feeds.read_matches(spark, small_lake)).collect()
    rated = [
        r for r in m
        if r["home_score"] is not None and r["away_score"] is not None and len(r["match_date"] or "") == 10
    ]
    rated.sort(key=lambda r: (r["match_date"], r["kick_off"] is not None, r["kick_off"] or "", r["match_id"]))
    rating = defaultdict(lambda: 1500.0)
    played = defaultdict(int)
    for r in rated:
        h, a = r["home_team"], r["away_team"]
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        s = 1.0 if r["home_score"] > r["away_score"] else 0.5 if r["home_score"] == r["away_score"] else 0.0
        d = 20 * (s - e)
        rating[h], rating[a] = rating[h] + d, rating[a] - d
        played[h] += 1
        played[a] += 1
    got = {r["team"]: (r["rating"], r["matches"]) for r in jobs.team_elo_ratings(spark, small_lake).collect()}
    assert set(got) == set(rating)
    for team, (value, n) in got.items():
        assert abs(value - rating[team]) < 1e-9 and n == played[team]
    assert abs(sum(v for v, _ in got.values()) / len(got) - 1500) < 1e-9


def test_connected_groups_on_the_feed(spark, small_lake):
    rows = feeds.read_matches(spark, small_lake).select("home_team", "away_team").collect()
    adj = defaultdict(set)
    for h, a in rows:
        adj[h].add(a)
        adj[a].add(h)
    got = {r["team"]: (r["group"], r["group_size"]) for r in jobs.team_connected_groups(spark, small_lake).collect()}
    seen = set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = set(), [start]
        while todo:
            t = todo.pop()
            if t not in comp:
                comp.add(t)
                todo.extend(adj[t] - comp)
        seen |= comp
        for t in comp:
            assert got[t] == (min(comp), len(comp))


def test_name_key_folds_accents_apostrophes_case_and_spaces():
    # Made-up names written in different ways.
    same = ["Kwabena N'Lazuma", "  kwabena  n’lazuma ", unicodedata.normalize("NFD", "KWABENA N'LAZUMA")]
    assert len({audits.name_key_text(s) for s in same}) == 1
    assert audits.name_key_text("Zoé") == audits.name_key_text("Zoé") == "zoe"


def test_name_variants_group_only_distinct_texts(spark, small_lake):
    out = jobs.name_variants(spark, small_lake).collect()
    for r in out:
        assert r["n"] == len(r["variants"]) >= 2
        assert r["variants"] == sorted(r["variants"])
        assert {audits.name_key_text(v) for v in r["variants"]} == {r["key"]}


def test_distinct_player_estimates_within_bound(spark, small_lake):
    est = {(r["competition_id"], r["season_id"]): r["players_est"] for r in jobs.approx_distinct_players(spark, small_lake).collect()}
    seasons = latest_deliveries(feeds.read_matches(spark, small_lake)).select("match_id", "competition_id", "season_id")
    exact = (
        feeds.read_match_events(spark, small_lake)
        .where("player_id is not null")
        .join(seasons, "match_id")
        .groupBy("competition_id", "season_id")
        .agg(F.count_distinct("player_id").alias("n"))
        .collect()
    )
    assert {(r[0], r[1]) for r in exact} == set(est)
    for c, s, n in exact:
        assert abs(est[(c, s)] - n) <= 0.08 * n
