"""Property tests: merge and replay agree with the sequential model on generated events."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spanaudit import schemas
from spanaudit.operators.history import audit_history
from spanaudit.operators.merge import merge_traces
from tests.model import FIELDS, records

BASE = dt.datetime(2024, 5, 6)

event = st.fixed_dictionaries({
    "trace": st.integers(0, 3),
    "status": st.sampled_from(["START", "END", "ERROR", "End", None]),
    "target": st.sampled_from([None, "a", "A", "b"]),
    "pid": st.sampled_from([None, "1", "2"]),
    "ms": st.integers(0, 5000),
})


def _events(drawn, seqs):
    out = []
    for seq, e in zip(seqs, drawn):
        t = BASE + dt.timedelta(milliseconds=e["ms"])
        s = e["status"]
        out.append({"seq": seq, "traceID": f"{e['trace']:032x}", "status": s, "productName": None,
                    "sourceSystem": None, "targetSystem": e["target"], "productId": e["pid"], "spanTime": t,
                    "startTimestamp": t if s and s.lower() == "start" else None,
                    "updateTimestamp": t if s and s.lower() != "start" else None})
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_merge_and_history_match_model(spark, drawn, rnd):
    seqs = list(range(1, len(drawn) + 1))
    rnd.shuffle(seqs)
    events = _events(drawn, seqs)
    final, history = records(events)
    df = spark.createDataFrame([tuple(e[f] for f in FIELDS) for e in events], schemas.AUDIT_EVENT)

    def as_dict(r):
        d = r.asDict()
        d["targetState"] = [(x.system, x.state) for x in d["targetState"]]
        return d

    assert {r.traceID: as_dict(r) for r in merge_traces(df.repartition(3)).collect()} == final
    got = {r.seq: {k: v for k, v in as_dict(r).items() if k != "seq"} for r in audit_history(df, chunk=4).collect()}
    assert got == history
