"""Held-out quality of the learned models on the largest test lake."""

import pandas as pd
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import models
from matchlake.sources import feeds

from . import helpers


def _auc(labels, scores) -> float:
    ranks = pd.Series(list(scores)).rank(method="average").to_numpy()
    labels = pd.Series(list(labels)).to_numpy() == 1
    pos, neg = labels.sum(), len(labels) - labels.sum()
    return float((ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_survival_model_is_discriminating_and_calibrated(spark, data_dir):
    out = jobs.passenger_survival_model(spark, f"{data_dir}/sf0.1").toPandas()
    assert len(out) >= 1000
    assert out.p_survived.between(0, 1).all()
    assert _auc(out.survived, out.p_survived) >= 0.75
    assert abs(out.p_survived.mean() - out.survived.mean()) <= 0.03


def test_shot_model_counts_every_shot_and_holds_out_well(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    per_team = jobs.expected_goals_model(spark, root).toPandas()
    shots = models.shots_with_features(feeds.read_match_events(spark, root))
    assert per_team.shots.sum() == shots.count()
    assert per_team.goals.sum() == shots.where("label = 1").count()
    # Refit on the training part and score the held-out fifth.
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    stages, vec = models._categorical("play_pattern")
    pipe = Pipeline(
        stages=[*stages, VectorAssembler(inputCols=["distance", "angle", "minute_f", vec], outputCol="features"),
                LogisticRegression(maxIter=100, regParam=0.01)]
    )
    model = pipe.fit(shots.where(F.col("match_id") % 5 != 0))
    held = model.transform(shots.where(F.col("match_id") % 5 == 0)).select(
        "label", vector_to_array("probability")[1].alias("p")
    ).toPandas()
    if len(held) >= 500 and held.label.sum() >= 30:
        assert _auc(held.label, held.p) >= 0.70
        assert abs(held.p.sum() - held.label.sum()) <= 0.15 * held.label.sum()


def test_outcome_model_gives_a_distribution_per_match(spark, small_lake):
    out = jobs.match_outcome_model(spark, small_lake).toPandas()
    assert len(out) > 0
    total = out.p_home_win + out.p_draw + out.p_away_win
    assert ((total - 1).abs() < 1e-9).all()
    assert set(out.predicted) <= {"home_win", "draw", "away_win"}


def test_outcome_model_reads_events_once(spark):
    rows = [helpers.match_row(match_id=i, home_team=f"T{i % 4}", away_team=f"T{(i + 1) % 4}", home_score=i % 3) for i in range(1, 16)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    events = helpers.events_df(spark, [helpers.event_row(match_id=i, team=f"T{i % 4}") for i in range(1, 16)])
    counted = events.mapInArrow(count, events.schema)
    assert models.match_outcome_model(helpers.matches_df(spark, rows), counted).count() == 15
    assert seen.value == 15
