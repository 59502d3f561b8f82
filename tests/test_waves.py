"""Waves of toxic comments: SQL equality, batch cuts, restarts, wrong dates and dropped state."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from toxlens.plans import streams
from toxlens.plans.naive_bayes import train_nb_on_comments
from toxlens.sources.tables import INCOMING_SCHEMA
from toxlens.streaming import waves
from tests.oracle import assert_same, duck
from tests.test_streams import _split_source


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_waves_match_sql(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    assert_same(streams.stream_abuse_waves(spark, d, str(tmp_path / "w")), duck(d), streams.STREAM_ABUSE_WAVES_SQL)


def test_cuts_and_restarts_change_nothing(spark, odd_dir, tmp_path):
    source, later = tmp_path / "src", tmp_path / "later"
    _split_source(spark, odd_dir, str(source), parts=4)
    _, model = train_nb_on_comments(spark, odd_dir, str(tmp_path / "nb"))
    os.rename(source / "p4", later)
    waves.run_waves(spark, str(source / "p*"), model, str(tmp_path / "w"), files_per_trigger=1)
    os.rename(later, source / "p4")
    for _ in range(2):
        waves.run_waves(spark, str(source / "p*"), model, str(tmp_path / "w"), files_per_trigger=1)
    assert_same(waves.abuse_waves(spark, str(tmp_path / "w")), duck(odd_dir), streams.STREAM_ABUSE_WAVES_SQL)
    # A batch that stopped after its state was written, but before the stream noted it, runs again.
    update = waves._update_waves(model, str(tmp_path / "w"))
    last = max(waves.finished_batches(spark, str(tmp_path / "w")))
    update(spark.read.schema(INCOMING_SCHEMA).parquet(str(source / "p4")), last)
    assert_same(waves.abuse_waves(spark, str(tmp_path / "w")), duck(odd_dir), streams.STREAM_ABUSE_WAVES_SQL)
