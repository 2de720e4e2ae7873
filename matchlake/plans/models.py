"""Learned models trained and scored with Spark ML.

Features are assembled with native expressions, models are fitted with
distributed optimisers (tree aggregation over partitions), and scoring is a
map-only transform. Held-out rows are chosen by a rule on the row key, so a
split is reproducible and never depends on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dedupe import latest_deliveries
from matchlake.plans.cleaning import PASSENGER_KEY, fill_with_upper_medians
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.feeds import feed_events

HOLD_OUT_MODULUS = 5
GOAL_X, GOAL_Y = 120.0, 40.0
# Goal posts are 8 units apart around the goal centre.
POST_HALF_WIDTH = 4.0


def _categorical(col: str) -> tuple[list, str]:
    idx = StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", handleInvalid="keep")
    return [idx, enc], f"{col}_vec"


def shots_with_features(events: DataFrame) -> DataFrame:
    """Distinct shots with two known coordinates, their label and geometric features."""
    shots = feed_events(events).where(F.col("type") == "Shot")
    raw_x, raw_y = F.get("location", 0), F.get("location", 1)
    shots = shots.where(raw_x.isNotNull() & raw_y.isNotNull())
    # A NaN coordinate keeps its shot in the counts; the model sees the pitch centre.
    x = F.nanvl(raw_x, F.lit(GOAL_X / 2))
    y = F.nanvl(raw_y, F.lit(GOAL_Y))
    dx = F.lit(GOAL_X) - x
    dy = F.abs(y - F.lit(GOAL_Y))
    distance = F.sqrt(dx * dx + dy * dy)
    # Angle subtended by the goal mouth, from the two posts.
    angle = F.abs(
        F.atan2(F.lit(POST_HALF_WIDTH) - dy, dx) + F.atan2(F.lit(POST_HALF_WIDTH) + dy, dx)
    )
    return shots.select(
        "match_id",
        "team",
        x.alias("x"),
        y.alias("y"),
        distance.alias("distance"),
        angle.alias("angle"),
        F.coalesce(F.col("minute"), F.lit(0)).cast("double").alias("minute_f"),
        F.coalesce(F.col("play_pattern"), F.lit("unknown")).alias("play_pattern"),
        F.coalesce(F.col("position"), F.lit("unknown")).alias("position"),
        (F.col("shot_outcome") == "Goal").cast("double").alias("label"),
    ).withColumn("label", F.coalesce("label", F.lit(0.0)))


def expected_goals_model(events: DataFrame) -> DataFrame:
    """Per team: shots, goals and the summed goal probability of a shot model.

    The model is a logistic regression on the distance to goal, the angle
    the goal mouth subtends, the minute and the play pattern, trained on
    matches outside the held-out fifth and applied to every shot.
    """
    shots = shots_with_features(events).persist()
    try:
        stages, cat_cols = _categorical("play_pattern")
        assembler = VectorAssembler(
            inputCols=["distance", "angle", "minute_f", cat_cols], outputCol="features"
        )
        lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
        train = shots.where(F.col("match_id") % HOLD_OUT_MODULUS != 0)
        model = Pipeline(stages=[*stages, assembler, lr]).fit(train)
        scored = model.transform(shots).withColumn("p", vector_to_array("probability")[1])
        return scored.groupBy("team").agg(
            F.count(F.lit(1)).alias("shots"),
            F.sum("label").cast("bigint").alias("goals"),
            F.sum("p").alias("xg"),
        )
    finally:
        shots.unpersist()


def passenger_survival_model(passengers: DataFrame) -> DataFrame:
    """Survival probability of held-out passengers from a logistic regression.

    Gaps in age and fare are filled with the exact upper median; a missing
    port of embarkation is its own category.
    """
    filled = fill_with_upper_medians(passengers, ["age", "fare"], PASSENGER_KEY)
    data = passengers.select(
        PASSENGER_KEY,
        F.col("survived").cast("double").alias("label"),
        "survived",
        F.col("pclass").cast("double").alias("pclass_f"),
        F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"),
        F.col("sib_sp").cast("double").alias("sib_sp_f"),
        F.col("parch").cast("double").alias("parch_f"),
        F.coalesce(F.col("embarked"), F.lit("missing")).alias("embarked"),
    ).join(filled, PASSENGER_KEY)
    data = data.withColumn("log_fare", F.log1p(F.coalesce("fare", F.lit(0.0))))
    stages, cat_cols = [], []
    for c in ["sex", "embarked"]:
        s, out = _categorical(c)
        stages += s
        cat_cols.append(out)
    pclass_s, pclass_vec = _categorical("pclass_f")
    assembler = VectorAssembler(
        inputCols=["age", "log_fare", "sib_sp_f", "parch_f", pclass_vec, *cat_cols], outputCol="features"
    )
    lr = LogisticRegression(maxIter=100, regParam=0.01)
    held_out = F.col(PASSENGER_KEY) % HOLD_OUT_MODULUS == 0
    model = Pipeline(stages=[*stages, *pclass_s, assembler, lr]).fit(data.where(~held_out))
    scored = model.transform(data.where(held_out))
    return scored.select(
        PASSENGER_KEY, "survived", vector_to_array("probability")[1].alias("p_survived")
    )


OUTCOMES = ["home_win", "draw", "away_win"]


def match_outcome_model(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Probabilities of home win, draw and away win from what was known before each match.

    Features are the two teams' Elo ratings, mean points, mean goal
    difference and mean shots (from the event feed) over their earlier
    matches, all produced by the sequential replay. Trained on matches
    outside the held-out fifth; every rated match is scored.
    """
    from matchlake.plans.event_analytics import team_match_stats
    from matchlake.plans.ratings import replay_matches

    stats = team_match_stats(events).select("match_id", "team", "shots")
    ensure_checkpoint_dir(events.sparkSession)
    replay = replay_matches(matches, stats).checkpoint()
    latest = latest_deliveries(matches).select("match_id", "home_score", "away_score")
    data = replay.join(latest, "match_id")
    label = (
        F.when(F.col("home_score") > F.col("away_score"), F.lit(0.0))
        .when(F.col("home_score") == F.col("away_score"), F.lit(1.0))
        .otherwise(F.lit(2.0))
    )
    data = data.withColumn("label", label).withColumn("elo_diff", F.col("home_before") - F.col("away_before"))
    features = [
        "elo_diff",
        "home_before",
        "away_before",
        "home_points_before",
        "away_points_before",
        "home_gd_before",
        "away_gd_before",
        "home_shots_before",
        "away_shots_before",
    ]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("match_id") % HOLD_OUT_MODULUS != 0))
    scored = model.transform(data)
    p = vector_to_array("probability")
    outcome = F.array(*[F.lit(o) for o in OUTCOMES])
    return scored.select(
        "match_id",
        "home_team",
        "away_team",
        p[0].alias("p_home_win"),
        p[1].alias("p_draw"),
        p[2].alias("p_away_win"),
        F.element_at(outcome, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.element_at(outcome, F.col("label").cast("int") + 1).alias("actual"),
        (F.col("match_id") % HOLD_OUT_MODULUS == 0).alias("held_out"),
    )
