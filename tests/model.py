"""A plain sequential model of the arrival-order merge, for tests."""

from __future__ import annotations

import datetime as dt
import random

FIELDS = ["seq", "traceID", "status", "productName", "sourceSystem", "targetSystem", "productId", "spanTime",
          "startTimestamp", "updateTimestamp"]


def fold(events):
    """Fold events (dicts) of one trace in seq order; returns the record after each event."""
    rec, out = None, []
    for e in sorted(events, key=lambda e: e["seq"]):
        if rec is None:
            rec = {"traceID": e["traceID"], "status": e["status"], "productName": e["productName"],
                   "sourceSystem": e["sourceSystem"], "targetSystem": e["targetSystem"], "targetState": [],
                   "productId": e["productId"], "error": None, "startTimestamp": e["startTimestamp"],
                   "updateTimestamp": e["updateTimestamp"]}
        else:
            if e["status"] is not None:
                rec["status"] = e["status"]
            for f in ("productId", "productName", "sourceSystem"):
                if rec[f] is None:
                    rec[f] = e[f]
            if e["targetSystem"] is not None:
                for entry in rec["targetState"]:
                    if entry[0].lower() == e["targetSystem"].lower():
                        entry[1] = e["status"]
                        break
                else:
                    rec["targetState"].append([e["targetSystem"], e["status"]])
            u = e["updateTimestamp"]
            if u is not None and (rec["updateTimestamp"] is None or u > rec["updateTimestamp"]):
                rec["updateTimestamp"] = u
        snap = dict(rec)
        snap["targetState"] = [tuple(x) for x in rec["targetState"]]
        out.append((e["seq"], snap))
    return out


def random_events(seed: int, traces: int = 60):
    """Random audit events with case variants, nulls, copies and out-of-order seq (made up for tests)."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 5, 6)
    seqs = list(range(1, traces * 12))
    rnd.shuffle(seqs)
    events = []
    for t in range(traces):
        trace = f"{t:032x}"
        for _ in range(rnd.randint(1, 9)):
            seq = seqs.pop()
            status = rnd.choice(["START", "END", "ERROR", "end", None])
            target = rnd.choice([None, None, "t1", "T1", "t2", "Target-3"]) if status != "START" else None
            time = base + dt.timedelta(milliseconds=rnd.randint(0, 10_000))
            events.append({
                "seq": seq, "traceID": trace, "status": status,
                "productName": rnd.choice([None, "p1", "p2"]), "sourceSystem": rnd.choice([None, "s1", "S2"]),
                "targetSystem": target, "productId": rnd.choice([None, "1", "2", "3"]), "spanTime": time,
                "startTimestamp": time if status and status.lower() == "start" else None,
                "updateTimestamp": time if status and status.lower() != "start" else None,
            })
    events += [dict(e) for e in rnd.sample(events, len(events) // 10)]
    return events


def records(events):
    by_trace = {}
    for e in {e["seq"]: e for e in events}.values():
        by_trace.setdefault(e["traceID"], []).append(e)
    history = {}
    final = {}
    for trace, evs in by_trace.items():
        h = fold(evs)
        for seq, snap in h:
            history[seq] = snap
        final[trace] = h[-1][1]
    return final, history
