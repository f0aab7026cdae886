"""When there are too many markets to broadcast, wide panel rows are not shuffled."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from troycast.operators import panel
from troycast.operators.features import feature_table
from troycast.plans.inputs import Feeds


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)


def test_features_reuse_panel_partitioning(session, odd_dir, monkeypatch, capsys):
    feeds = Feeds.read(session, odd_dir)
    expected = feature_table(feeds.panel())
    monkeypatch.setattr(panel, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(panel, "INSTRUMENTS_PER_SALT", 2)
    cohort_panel_df = feeds.panel(keep_cohorts=True)
    features = feature_table(cohort_panel_df, panel.series_keys(cohort_panel_df))
    price_shuffles = [
        cols
        for cols in get_shuffled_columns(features, capsys)
        if "price_per_gram" in cols
    ]
    assert len(price_shuffles) == 1 and "cpi" not in price_shuffles[0]
    assert_same_rows(features.drop(panel.COHORT), expected)
