"""Ready-to-run jobs: each takes a session and the root folder of a landed lake.

The root holds one Parquet dataset per feed (``matches.parquet``,
``match_events.parquet``, ``competitions.parquet``, ``passengers.parquet``).
Each job returns a DataFrame; nothing is collected. Jobs that write tables
place them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.lookup import materialize
from matchlake.plans import (
    audits,
    cleaning,
    dashboards,
    dimensions,
    event_analytics,
    facts,
    incremental,
    match_analytics,
    models,
    passing_play,
    ratings,
    reporting,
    scouting,
    sketches,
    sql_reports,
    updates,
    validation,
    warehouse,
)
from matchlake.plans.model import FeedModel
from matchlake.session import ensure_checkpoint_dir, fresh_path, work_path
from matchlake.sources import feeds, lake
from matchlake.sources.parts import PartStore


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_matches(spark, root)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_match_events(spark, root)


def _lake_root(spark: SparkSession, root: str) -> str:
    """Where the feeds of ``root`` are landed."""
    return work_path(spark, "lake", warehouse.database_for(root))


# Dimensions ---------------------------------------------------------------


def team_dim(spark: SparkSession, root: str) -> DataFrame:
    """Home teams with provider ids, filler ids for teams without one."""
    return FeedModel(spark, root).teams.frame


def stadium_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stadium texts with dense name-ordered ids."""
    return dimensions.stadium_dim(_matches(spark, root))


def referee_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct referee texts with dense name-ordered ids."""
    return dimensions.referee_dim(_matches(spark, root))


def manager_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct home manager texts with dense name-ordered ids."""
    return dimensions.manager_dim(_matches(spark, root))


def player_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (player id, name) pairs of the event feed."""
    return dimensions.player_dim(_events(spark, root))


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of the match calendar."""
    return dimensions.date_dim(_matches(spark, root))


def dimension_lookup_by_ids(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension rows for a list of team ids."""
    return dashboards.dimension_lookup_by_ids(FeedModel(spark, root).teams.frame)


# Facts --------------------------------------------------------------------


def event_fact(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated player events keyed by the hashed composite key."""
    return FeedModel(spark, root).event_fact()


def match_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and stage of each match at its latest delivery."""
    return facts.match_dim(_matches(spark, root))


def match_fact(spark: SparkSession, root: str) -> DataFrame:
    """Keys, scores, goals and penalty status of each match."""
    return FeedModel(spark, root).match_fact()


def match_wide(spark: SparkSession, root: str) -> DataFrame:
    """match_dim and match_fact side by side, one row per match_fact row."""
    model = FeedModel(spark, root)
    return facts.match_wide(model.match_dim(), model.match_fact())


def player_aggregated_fact(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen tournament counts per player."""
    return FeedModel(spark, root).player_aggregated_fact()


def duplicate_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Event keys that several candidate rows share, and how they differ."""
    model = FeedModel(spark, root)
    return facts.duplicate_event_keys(facts.event_candidates(model.events, model.teams))


# Reporting and dashboards -------------------------------------------------


def event_fact_reporting(spark: SparkSession, root: str) -> DataFrame:
    """Events with match, player and team attributes."""
    model = FeedModel(spark, root)
    match_dim_ = materialize(model.match_dim())
    return reporting.event_fact_reporting(model.event_fact(), match_dim_, model.players, model.teams)


def match_fact_reporting(spark: SparkSession, root: str) -> DataFrame:
    """Matches with names and the home result."""
    model = FeedModel(spark, root)
    return reporting.match_fact_reporting(
        model.match_fact(), model.teams, model.managers, model.stadiums, model.referees
    )


def tournament_totals(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.tournament_totals(_matches(spark, root))


def top_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.top_scoring_teams(_matches(spark, root))


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.team_summary(_matches(spark, root))


def compare_players(spark: SparkSession, root: str) -> DataFrame:
    players = dashboards.DEFAULT_PLAYERS
    return dashboards.compare_players(FeedModel(spark, root).player_aggregated_fact(players), players)


def player_overview(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.player_overview(FeedModel(spark, root).player_aggregated_fact())


# Match analytics ----------------------------------------------------------


def league_table(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.league_table(_matches(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.head_to_head(_matches(spark, root))


def manager_records(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.manager_records(_matches(spark, root))


def stadium_goal_rates(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.stadium_goal_rates(_matches(spark, root))


def tournament_date_span(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.tournament_date_span(_matches(spark, root))


def team_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.team_form_rolling(_matches(spark, root))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per competition season: size, scoring and level knockouts."""
    return match_analytics.season_summary(_matches(spark, root), _events(spark, root))


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each match record with the time it was valid."""
    return match_analytics.match_history(_matches(spark, root))


def matches_without_events(spark: SparkSession, root: str) -> DataFrame:
    return match_analytics.matches_without_events(_matches(spark, root), _events(spark, root))


# Event analytics ----------------------------------------------------------


def team_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.team_match_stats(_events(spark, root))


def player_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.player_match_stats(_events(spark, root))


def possession_summary(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.possession_summary(_events(spark, root))


def zone_activity(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.zone_activity(_events(spark, root))


def pass_completion_by_player(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.pass_completion_by_player(_events(spark, root))


def shot_zones(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.shot_zones(_events(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.event_type_counts(_events(spark, root))


def windowed_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.windowed_event_counts(_events(spark, root))


def player_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each player's goals and shots over their last five matches."""
    return event_analytics.player_form_rolling(_matches(spark, root), _events(spark, root))


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.top_scorers(_matches(spark, root), _events(spark, root))


def referee_discipline(spark: SparkSession, root: str) -> DataFrame:
    return event_analytics.referee_discipline(_matches(spark, root), _events(spark, root))


# Play and players ---------------------------------------------------------


def player_threat_added(spark: SparkSession, root: str) -> DataFrame:
    """How much each player's completed passes and carries raised the chance of a goal."""
    database = warehouse.database_for(root)
    warehouse.ensure_database(spark, database)

    def store(cells: DataFrame) -> DataFrame:
        warehouse.write_table(cells, database, "pitch_cell_values")
        return warehouse.read_table(spark, database, "pitch_cell_values")

    return passing_play.player_threat_added(feeds.read_detailed_events(spark, root), store)


def pass_network(spark: SparkSession, root: str) -> DataFrame:
    """Links given and received by each player of a team, and the player's influence."""
    database = warehouse.database_for(root)
    warehouse.ensure_database(spark, database)
    warehouse.write_table(passing_play.pass_links(feeds.read_detailed_events(spark, root)), database, "pass_links")
    return passing_play.pass_network(warehouse.read_table(spark, database, "pass_links"))


def play_by_score_state(spark: SparkSession, root: str) -> DataFrame:
    """Passes, shots and goals of each team and its opponents while leading, level or trailing."""
    return passing_play.play_by_score_state(feeds.read_detailed_events(spark, root))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten players whose playing profile is nearest to that of each chosen player."""
    return scouting.similar_players(FeedModel(spark, root).player_aggregated_fact(), dashboards.DEFAULT_PLAYERS)


def scouting_report(spark: SparkSession, root: str) -> DataFrame:
    """Every player's measures per match, ranked among the players of the same position."""
    model = FeedModel(spark, root)
    ensure_checkpoint_dir(spark)
    fact = model.event_fact().select("player_id", "match_id", "position", *facts.COUNTED_COLUMNS).checkpoint()
    return scouting.scouting_report(fact, facts.player_aggregated_fact(fact, model.players.frame))


# Audits -------------------------------------------------------------------


def events_without_player(spark: SparkSession, root: str) -> DataFrame:
    return audits.events_without_player(_events(spark, root))


def events_without_match(spark: SparkSession, root: str) -> DataFrame:
    return audits.events_without_match(_matches(spark, root), _events(spark, root))


def player_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.player_name_conflicts(_events(spark, root))


def team_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.team_id_conflicts(_events(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.schema_drift_report(_events(spark, root))


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_event_arrivals(_events(spark, root))


def null_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.null_key_profile(
        feeds.read_competitions(spark, root),
        _matches(spark, root),
        _events(spark, root),
        feeds.read_passengers(spark, root),
    )


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each match's official score beside the goals in its event feed."""
    return audits.reconcile_scores(_matches(spark, root), _events(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.name_variants(_matches(spark, root), _events(spark, root))


# Sketches -----------------------------------------------------------------


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_players(_matches(spark, root), _events(spark, root))


def approx_location_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_location_quantiles(_events(spark, root))


def approx_heavy_hitter_players(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hitter_players(_events(spark, root))


# Cleaning and validation ------------------------------------------------


def column_upper_medians(spark: SparkSession, root: str) -> DataFrame:
    """Upper median, values and gaps of each numeric passenger column."""
    return cleaning.column_upper_medians(feeds.read_passengers(spark, root))


def clean_passenger_list(spark: SparkSession, root: str) -> DataFrame:
    """Six numeric passenger columns with gaps filled, written as Parquet and read back."""
    out = fresh_path(spark, "clean_passenger_list")
    return cleaning.clean_passenger_list(feeds.read_passengers(spark, root), out)


def validate_matches(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of the match feed; failing rows quarantined, the rest passed on."""
    base = fresh_path(spark, "validate_matches")
    return validation.validate_matches(_matches(spark, root), f"{base}/quarantine", f"{base}/accepted")


def validate_match_events(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of the event feed; failing rows quarantined, the rest landed as the current events."""
    landed = lake.VersionedTable(spark, f"{_lake_root(spark, root)}/match_events")

    def land(rows: DataFrame) -> None:
        landed.commit(feeds.conform_events(rows), (landed.current_version() or 0) + 1, "validated")

    quarantine = fresh_path(spark, "validate_match_events", "quarantine")
    return validation.validate_match_events(_matches(spark, root), _events(spark, root), quarantine, land)


# Team graph and ratings ---------------------------------------------------


def team_connected_groups(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_connected_groups(_matches(spark, root))


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_elo_ratings(_matches(spark, root))


# Learned models -----------------------------------------------------------


def expected_goals_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual goals per team from a shot model."""
    return models.expected_goals_model(_events(spark, root))


def passenger_survival_model(spark: SparkSession, root: str) -> DataFrame:
    """Survival probability of held-out passengers."""
    return models.passenger_survival_model(feeds.read_passengers(spark, root))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Home win, draw and away win probabilities of every rated match."""
    return models.match_outcome_model(_matches(spark, root), _events(spark, root))


# Warehouse builds ---------------------------------------------------------


def model_dimensions_and_event_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the five dimensions and the range-partitioned event fact."""
    return warehouse.model_dimensions_and_event_fact(spark, root)


def event_fact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the event fact written in match_id ranges."""
    return warehouse.event_fact_partitions(spark, root)


def build_match_models(spark: SparkSession, root: str) -> DataFrame:
    """Write match_dim and match_fact from the written dimensions."""
    return warehouse.match_models(spark, root)


def build_player_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write player_aggregated_fact from the written event fact and player dimension."""
    return warehouse.player_fact(spark, root)


def build_reporting_layer(spark: SparkSession, root: str) -> DataFrame:
    """Store event_fact_reporting and define the match_fact_reporting view."""
    return warehouse.reporting_layer(spark, root)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all eleven warehouse outputs in dependency order."""
    return warehouse.refresh_warehouse(spark, root)


def check_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Whether every key in the written facts finds exactly one dimension row."""
    return warehouse.check_warehouse(spark, root)


UPDATE_CUTOFF = "2025-01-01 00:00:00"


def update_warehouse(spark: SparkSession, root: str, cutoff: str = UPDATE_CUTOFF) -> DataFrame:
    """Load the deliveries before ``cutoff``, update with all others, and report both row counts."""
    store = PartStore(spark, fresh_path(spark, "updated_warehouse"))
    matches, events = _matches(spark, root), _events(spark, root)

    def loaded(column: str) -> F.Column:
        return F.coalesce(F.col(column) < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))

    earlier = events.where(loaded("ingested_at"))
    updates.update_warehouse(store, matches.where(loaded("last_updated")), earlier, earlier.limit(0), "first load")
    before = updates.row_counts(store, warehouse.ALL_OUTPUTS)
    later = matches.where(~loaded("last_updated")), events.where(~loaded("ingested_at"))
    updates.update_warehouse(store, *later, earlier, "update")
    after = updates.row_counts(store, warehouse.ALL_OUTPUTS)
    rows = [(name, before[name], after[name]) for name in warehouse.ALL_OUTPUTS]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# Landing, export and incremental merges -----------------------------------


def ingest_feeds_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Land the three feeds as conformed, tagged Parquet datasets."""
    return lake.land_feeds(
        feeds.read_competitions(spark, root), _matches(spark, root), _events(spark, root), _lake_root(spark, root)
    )


def load_season(
    spark: SparkSession, root: str, competition_id: int | None = None, season_id: int | None = None
) -> DataFrame:
    """Land one season's matches with their events; by default the season with most matches."""
    matches = _matches(spark, root)
    if competition_id is None or season_id is None:
        competition_id, season_id = lake.busiest_season(matches) or (None, None)
    store = PartStore(spark, work_path(spark, "season", warehouse.database_for(root)))
    return lake.land_season(matches, _events(spark, root), competition_id, season_id, store)


def append_event_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The event feed and the provider's newer format as one dataset."""
    out = fresh_path(spark, "all_events")
    both = feeds.append_event_feeds(feeds.conform_events(_events(spark, root)), feeds.read_detailed_events(spark, root))
    both.write.parquet(out)
    return spark.read.schema(both.schema).parquet(out)


def run_sql_reports(spark: SparkSession, root: str, reports: Mapping[str, str] = sql_reports.DISTINCT_NAMES) -> DataFrame:
    """Run SQL reports over the feeds as Competitions, Matches and Events and publish each result."""
    readers = {
        "Competitions": lambda session: feeds.read_competitions(session, root),
        "Matches": lambda session: feeds.read_matches(session, root),
        "Events": lambda session: feeds.read_match_events(session, root),
    }
    return sql_reports.run_sql_reports(spark, readers, reports, fresh_path(spark, "sql_reports"))


def export_matches_csv(spark: SparkSession, root: str) -> DataFrame:
    """The match feed written as CSV with a header and read back."""
    out = fresh_path(spark, "matches_csv")
    lake.export_csv(_matches(spark, root).select(*schemas.MATCH_FEED_COLUMNS), out)
    schema = schemas.MATCH_FEED
    return lake.read_csv(spark, out, schema)


UPSERT_PERIOD = "quarter"
MERGE_PERIOD = "quarter"


def upsert_matches_latest(spark: SparkSession, root: str) -> DataFrame:
    """Match deliveries merged quarter by quarter of last_updated into a current table."""
    matches = _matches(spark, root)
    table = lake.VersionedTable(spark, fresh_path(spark, "matches_latest"))
    return incremental.upsert_matches(table, incremental.calendar_batches(matches, "last_updated", UPSERT_PERIOD))


def merge_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Event batches by quarter of ingested_at merged in load order into the event fact.

    A stopped job goes on where it was when started again. Event keys hold team
    ids, so a changed team dimension starts a table of its own.
    """
    model = FeedModel(spark, root)
    teams = model.teams.frame.agg(F.sum(F.xxhash64("team_id", "team").cast("decimal(38,0)"))).first()[0]
    path = work_path(spark, "event_fact_merged", warehouse.database_for(root), f"teams-{teams or 0}")
    return incremental.merge_event_batches(spark, model.events, model.teams, path, MERGE_PERIOD)


__all__ = sorted(
    name
    for name, value in dict(globals()).items()
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
