from pyspark.sql import functions as F

from matchlake.functions.football import penalties_status


def test_goalless_match_without_a_stage_had_no_penalties(spark):
    rows = spark.createDataFrame([(None, 0), ("Final", 0), ("Final", 1), ("Group Stage", 0)], "stage string, goals long")
    found = [r[0] for r in rows.select(penalties_status(F.col("stage"), F.col("goals"))).collect()]
    assert found == ["No_Penalties_Finished", "Penalties_Finished", "No_Penalties_Finished", "No_Penalties_Allowed"]
