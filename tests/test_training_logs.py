"""Training-log queries against their SQL statements, and restart rules."""

from __future__ import annotations

import datetime as dt

import pytest

from toxlens.plans import training_logs as tl
from tests.oracle import assert_same, duck

CASES = [
    (tl.flatten_results_json, tl.FLATTEN_RESULTS_JSON_SQL),
    (tl.compare_sequence_runs, tl.COMPARE_SEQUENCE_RUNS_SQL),
    (tl.compare_experiments, tl.COMPARE_EXPERIMENTS_SQL),
    (tl.best_epochs, tl.BEST_EPOCHS_SQL),
    (tl.early_stop_epoch, tl.EARLY_STOP_EPOCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


def _runs(spark, rows):
    from toxlens.sources.tables import TRAINING_RUNS_SCHEMA
    return spark.createDataFrame(rows, TRAINING_RUNS_SCHEMA)


def test_restart_takes_latest_row_and_quarantines(spark, tmp_path):
    t0 = dt.datetime(2020, 1, 1)
    first = '{"1": {"loss": 0.9, "overall": {"accuracy": 50, "auc_roc": -100}}, "2": {"loss": 0.8}}'
    again = '{"2": {"loss": 0.7}, "3": {"loss": 0.6}}'
    rows = [(1, "m", 0.2, 0.5, "adam", 50, 50, True, 500, t0, first),
            (2, "m", 0.2, 0.5, "adam", 50, 50, True, 500, t0 + dt.timedelta(hours=1), again),
            (3, "m", 0.2, 0.5, "adam", 50, 50, True, 500, t0, '{"4": {"loss": 0.5'),  # cut-off text, made up
            ]
    parsed = tl.with_parsed_results(_runs(spark, rows))
    got = {r.epoch: (r.loss, r.auc_roc, r.accuracy) for r in tl.resolved_epochs(parsed).collect()}
    assert got == {1: (0.9, None, 50.0), 2: (0.7, None, None), 3: (0.6, None, None)}
    tl.quarantine_invalid(spark, parsed, str(tmp_path / "q"))
    assert [r.run_id for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [3]
