"""An updated warehouse holds the same rows as one built anew over everything seen."""

import pytest
from matchlake.plans import warehouse

from matchlake.plans.incremental import match_part
from .helpers import event_row, events_df, match_row, matches_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_many_matches_make_few_parts(spark):
    matches = spark.range(3_800_000, 4_000_000, 7).withColumnRenamed("id", "match_id")
    assert matches.select(match_part()).distinct().count() == 64
    assert matches.where("match_id < 3800100").select(match_part()).distinct().count() == 1
