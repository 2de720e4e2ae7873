"""Plan shape: native expressions, pushed filters, pruned columns, broadcast only when small."""

from matchlake import jobs
from matchlake.operators import lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_fact_runs_without_python_and_broadcasts_the_team_dimension(spark, small_lake):
    plan = _plan(jobs.event_fact(spark, small_lake))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(player_id)]" in plan


def test_large_dimensions_are_not_broadcast(spark, small_lake, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.match_fact(spark, small_lake))
        # The six name lookups fall back to shuffle joins.
        assert plan.count("SortMergeJoin") >= 6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_scans_read_only_needed_columns(spark, small_lake):
    plan = _plan(jobs.events_without_player(spark, small_lake))
    assert "ReadSchema: struct<player_id:double,match_id:bigint,type:string>" in plan


def test_chosen_players_and_offences_are_filtered_before_the_shuffle(spark, small_lake):
    assert "PushedFilters: [In(player_id, [5000.0,5001.0,5002.0])" in _plan(jobs.compare_players(spark, small_lake))
    assert "PushedFilters: [Or(" in _plan(jobs.referee_discipline(spark, small_lake))


def test_possessions_read_the_feed_once(spark, small_lake):
    assert _plan(jobs.possession_summary(spark, small_lake)).count("FileScan") == 1
