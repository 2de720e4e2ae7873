import math

import pytest
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans import scouting

M = schemas.PLAYER_MEASURES
FACT = "player_id int, player string, " + ", ".join(f"{m} bigint" for m in M)


def _fact(spark, counts):
    """(player_id, player, first measures ...) with zeros for the rest."""
    return spark.createDataFrame([(p, n, *c, *[0] * (len(M) - len(c))) for p, n, *c in counts], FACT)


def test_nearest_players_equal_a_full_comparison(spark):
    counts = [(i, f"p{i}", i % 5, (i * 7) % 4, (i * i) % 6, 1) for i in range(1, 30)]
    counts += [(1, "P1 again", *counts[0][2:]), (90, "idle")]
    got = scouting.similar_players(_fact(spark, counts), [3, 3, 17, 90, 999, None], k=6).collect()
    shares = {p: [v / sum(c) for v in c] for p, _, *c in counts[:29]}
    columns = list(zip(*shares.values()))
    means = [sum(c) / len(c) for c in columns]
    spreads = [math.sqrt(sum((v - m) ** 2 for v in c) / len(c)) for c, m in zip(columns, means)]
    profile = {p: [(v - m) / s for v, m, s in zip(c, means, spreads)] for p, c in shares.items()}
    names = {p: n for p, n, *_ in counts[:29]} | {1: "P1 again"}
    for chosen in (3, 17):
        far = sorted((round(math.dist(profile[chosen], v), 9), p) for p, v in profile.items() if p != chosen)[:6]
        mine = sorted((r for r in got if r["player_id"] == chosen), key=lambda r: r["rank"])
        assert [(r["rank"], r["similar_player_id"], r["similar_player"]) for r in mine] == [
            (i, p, names[p]) for i, (_, p) in enumerate(far, 1)
        ]
        assert [r["distance"] for r in mine] == pytest.approx([d for d, _ in far], abs=1e-8)
    assert {r["player_id"] for r in got} == {3, 17}


def test_nearest_players_read_the_player_counts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(player_id):
        read.add(1)
        return player_id

    fact = _fact(spark, [(i, f"p{i}", i, 5) for i in range(1, 21)])
    found = scouting.similar_players(fact.withColumn("player_id", counted("player_id")), [3], k=2)
    assert found.count() == 2
    assert read.value == 20


def test_report_ranks_players_of_one_position(spark):
    # Passes per match in attack: 2, 2 and 5; the last player changes position once.
    fact = _fact(spark, [(1, "a", 4), (2, "b", 2), (3, "c", 5), (3, "b2", 5), (4, "d", 9), (5, "none", 1)])
    played = [(1, 1, "F"), (1, 2, "F"), (2, 1, "F"), (3, 1, "F"), (3, 1, None), (4, 1, "D"), (4, 2, "F"), (5, 1, None)]
    events = spark.createDataFrame(played, "player_id int, match_id int, position string")
    out = {r["player_id"]: r for r in scouting.scouting_report(events, fact).where("measure = 'total_passes'").collect()}
    assert {p: (r["player"], r["position"], r["matches"], r["per_match"]) for p, r in out.items()} == {
        1: ("a", "F", 2, 2.0),
        2: ("b", "F", 1, 2.0),
        3: ("b2", "F", 1, 5.0),
        4: ("d", "D", 2, 4.5),
    }
    assert {p: r["percentile"] for p, r in out.items()} == {1: 0.0, 2: 0.0, 3: pytest.approx(200 / 3), 4: 0.0}
