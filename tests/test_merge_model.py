"""The merge, the replay and incremental folds agree with a sequential model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spanaudit import schemas
from spanaudit.operators import history
from spanaudit.operators.history import audit_history
from spanaudit.operators.merge import fold_events, merge_traces, state_to_records
from tests.model import FIELDS, random_events, records


def _df(spark, events):
    return spark.createDataFrame([tuple(e[f] for f in FIELDS) for e in events], schemas.AUDIT_EVENT)


def _as_dict(row):
    d = row.asDict(recursive=False)
    d["targetState"] = [(x.system, x.state) for x in d["targetState"]]
    return d


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_matches_model(spark, seed):
    events = random_events(seed)
    final, _ = records(events)
    got = {r.traceID: _as_dict(r) for r in merge_traces(_df(spark, events)).collect()}
    assert got == final


@pytest.mark.parametrize("chunk", [5, 1 << 20])
def test_history_matches_model_on_every_prefix(spark, chunk):
    events = random_events(7)
    _, history = records(events)
    dedup = list({e["seq"]: e for e in events}.values())
    got = {r.seq: {k: v for k, v in _as_dict(r).items() if k != "seq"}
           for r in audit_history(_df(spark, dedup), chunk=chunk).collect()}
    assert got == history


def test_history_cuts_by_events_however_wide_the_gaps(spark):
    events = random_events(7)
    narrow = _df(spark, list({e["seq"]: e for e in events}.values()))
    wide = narrow.withColumn("seq", F.col("seq") * (1 << 40))
    borders = history._borders(narrow, 1 << 20), history._borders(wide, 1 << 20)
    assert borders == ([], [])
    assert len(history._borders(wide, 10)) == len(history._borders(narrow, 10)) == -(-narrow.count() // 10) - 1


@pytest.mark.parametrize("seed", [4, 5])
def test_incremental_folds_match_full_merge(spark, seed):
    events = random_events(seed)
    final, _ = records(events)
    rnd = random.Random(seed)
    rnd.shuffle(events)
    cuts = sorted(rnd.sample(range(1, len(events)), 4))
    state = None
    for lo, hi in zip([0] + cuts, cuts + [len(events)]):
        state = fold_events(_df(spark, events[lo:hi]), state)
        state = spark.createDataFrame(state.collect(), state.schema)
    got = {r.traceID: _as_dict(r) for r in state_to_records(state).collect()}
    assert got == final
    again = fold_events(_df(spark, events[: len(events) // 2]), state)
    assert {r.traceID: _as_dict(r) for r in state_to_records(again).collect()} == final
