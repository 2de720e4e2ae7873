"""One modelling run over a lake root: dimensions are built and materialised once.

Each dimension is checkpointed when first needed, so every fact and report in
the run joins against the very same ids (a dimension recomputed per use could
differ if the feeds changed underneath), and its exact size decides whether
it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.lookup import Dimension, materialize
from matchlake.plans import dimensions, facts
from matchlake.sources import feeds


class FeedModel:
    """Lazily built warehouse tables for the feeds landed under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def matches(self) -> DataFrame:
        return feeds.read_matches(self.spark, self.root)

    @cached_property
    def events(self) -> DataFrame:
        return feeds.read_match_events(self.spark, self.root)

    @cached_property
    def team_ids(self) -> DataFrame:
        return materialize(dimensions.team_ids_from_events(self.events)).frame

    @cached_property
    def teams(self) -> Dimension:
        return materialize(dimensions.team_dim(self.matches, self.team_ids))

    @cached_property
    def stadiums(self) -> Dimension:
        return materialize(dimensions.stadium_dim(self.matches))

    @cached_property
    def referees(self) -> Dimension:
        return materialize(dimensions.referee_dim(self.matches))

    @cached_property
    def managers(self) -> Dimension:
        return materialize(dimensions.manager_dim(self.matches))

    @cached_property
    def players(self) -> Dimension:
        return materialize(dimensions.player_dim(self.events))

    def event_fact(self) -> DataFrame:
        return facts.event_fact(self.events, self.teams)

    def match_dim(self) -> DataFrame:
        return facts.match_dim(self.matches)

    def match_fact(self) -> DataFrame:
        return facts.match_fact(self.matches, self.teams, self.managers, self.stadiums, self.referees)

    def player_aggregated_fact(self, players: Sequence[int] | None = None) -> DataFrame:
        """The player fact; with ``players`` only theirs, and only their events are read.

        The player is part of the event key, so leaving out other players'
        events before deduplication changes nothing for the chosen ones.
        """
        if players is not None:
            events = self.events.where(F.col("player_id").isin([float(p) for p in players]))
            return facts.player_aggregated_fact(facts.event_fact(events, self.teams), dimensions.player_dim(events))
        return facts.player_aggregated_fact(self.event_fact(), self.players.frame)
