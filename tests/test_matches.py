from datetime import datetime

from pyspark.sql import functions as F

from matchlake.functions.football import match_result, penalties_status
from matchlake.operators.dedupe import latest_deliveries
from matchlake.plans import facts, match_analytics

from .helpers import match_row, matches_df


def test_penalty_flag_and_result(spark):
    df = spark.createDataFrame(
        [("Group Stage", 0, 0), ("Final", 0, 0), ("Final", 1, 1), (None, 2, 1), ("Final", None, 1), ("Final", 1, 2)],
        "stage string, h int, a int",
    )
    out = df.select(
        penalties_status(F.col("stage"), F.col("h") + F.col("a")).alias("p"), match_result(F.col("h"), F.col("a")).alias("r")
    ).collect()
    assert [r["p"] for r in out] == [
        "No_Penalties_Allowed",
        "Penalties_Finished",
        "No_Penalties_Finished",
        "No_Penalties_Finished",
        "No_Penalties_Finished",
        "No_Penalties_Finished",
    ]
    assert [r["r"] for r in out] == ["Draw", "Draw", "Draw", "Win", "Draw", "Loss"]


def test_kick_off_takes_match_date_in_any_time_zone(spark):
    m = matches_df(spark, [match_row(match_id=1), match_row(match_id=2, kick_off="25:00:00.000")])
    for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows = {r["match_id"]: r["kick_off"] for r in facts.match_dim(m).collect()}
        assert rows[1] == datetime(2024, 1, 14, 19, 0)
        assert rows[2] is None
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_delivery_wins_and_ties_break_on_remaining_columns(spark):
    m = matches_df(
        spark,
        [
            match_row(match_id=1, home_score=1, last_updated=datetime(2024, 1, 1)),
            match_row(match_id=1, home_score=3, last_updated=datetime(2024, 2, 1)),
            match_row(match_id=1, home_score=2, last_updated=datetime(2024, 2, 1)),
            match_row(match_id=1, home_score=None, last_updated=datetime(2024, 2, 1)),
        ],
    )
    assert [r["home_score"] for r in latest_deliveries(m).collect()] == [2]


def test_team_summary_laws_and_null_scores(spark):
    m = matches_df(
        spark,
        [
            match_row(match_id=1, home_team="A", away_team="B", home_score=2, away_score=1),
            match_row(match_id=2, home_team="B", away_team="C", home_score=None, away_score=1),
            match_row(match_id=3, home_team="C", away_team="A", home_score=0, away_score=0),
        ],
    )
    rows = {r["team"]: r for r in match_analytics.team_summary(m).collect()}
    assert sum(r["won"] for r in rows.values()) == sum(r["lost"] for r in rows.values())
    for r in rows.values():
        assert r["won"] + r["drawn"] + r["lost"] == r["played"]
    assert (rows["B"]["drawn"], rows["B"]["goals_for"], rows["B"]["goals_against"]) == (1, 1, 3)


def test_rolling_form_matches_a_python_window(spark):
    rows = []
    for i in range(40):
        rows.append(
            match_row(
                match_id=100 + i,
                match_date=f"2024-01-{1 + i % 28:02d}",
                kick_off=None if i % 7 == 0 else "19:00:00.000",
                home_team="Hot",
                away_team=f"T{i % 3}",
                home_score=i % 3,
                away_score=(i // 3) % 3,
            )
        )
    got = match_analytics.team_form_rolling(matches_df(spark, rows)).where(F.col("team") == "Hot").collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[0]))
    pts = [3 if r[7] > r[8] else 1 if r[7] == r[8] else 0 for r in ordered]
    want = {r[0]: (sum(pts[max(0, k - 4): k + 1]), min(k + 1, 5)) for k, r in enumerate(ordered)}
    assert {r["match_id"]: (r["form_points"], r["window_matches"]) for r in got} == want


def test_options_for_level_knockouts_and_both_sides(spark):
    from matchlake.functions.football import pitch_zone
    from matchlake.plans import dimensions

    df = spark.createDataFrame([("Final", 1, 1), ("Final", 0, 0), ("Group Stage", 1, 1)], "stage string, h int, a int")
    level = penalties_status(F.col("stage"), F.col("h") + F.col("a"), F.col("h"), F.col("a"), rule="level")
    assert [r[0] for r in df.select(level).collect()] == ["Penalties_Finished", "Penalties_Finished", "No_Penalties_Allowed"]
    m = matches_df(spark, [match_row(home_team="A", away_team="B", home_managers="MA", away_managers="MB")])
    assert {r["manager"] for r in dimensions.manager_dim(m).collect()} == {"MA"}
    assert {r["manager"] for r in dimensions.manager_dim(m, sides="both").collect()} == {"MA", "MB"}
    z = spark.createDataFrame([(None,)], "location array<double>").select(pitch_zone(F.col("location"), unknown="Unknown"))
    assert z.first()[0] == "Unknown"
