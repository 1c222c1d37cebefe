"""Merging audit events into one audit record per trace.

Semantics (arrival order = `seq`):
  * the trace's first event is the record's base: its targetSystem and
    startTimestamp stay, even when null, and its target is not added to
    targetState;
  * status is the last non-null status; productId, productName and
    sourceSystem are the first non-null values;
  * updateTimestamp is the greatest non-null updateTimestamp; error is null;
  * targetState has one entry per target system compared ignoring case, in
    order of first appearance after the first event, spelled as at that
    appearance, holding the status of that system's last event (even null).

Plan. Every field is kept as a small "partial" that combines associatively,
so the merge is a pair of partial-then-final aggregations and a hot trace is
collapsed map-side before any shuffle:

  trace partials   groupBy(traceID)        min / min_by / max_by on structs
  target entries   groupBy(traceID, lower(system)) after an anti-join that
                   drops each trace's first event, keyed by (traceID, seq)
                   so even a trace holding a third of all rows spreads out
  record           entries collected per trace (bounded by the number of
                   distinct target systems) joined to the trace partials

The same partials are the stored state of incremental and streaming merges:
`fold_events(events, state)` folds a batch of events into a previous state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanaudit import schemas

PARTIAL_COLUMNS = ["traceID", "first_seq", "first", "st", "pid", "pname", "src", "upd"]
ENTRY_COLUMNS = ["traceID", "lsys", "first_at", "last_at"]
STATE_COLUMNS = PARTIAL_COLUMNS + ["entries"]


def _tagged(value: str, order: str = "seq") -> Column:
    v = F.col(value)
    return F.when(v.isNotNull(), F.struct(F.col(order).alias("s"), v.alias("v")))


def event_partials(events: DataFrame, *keep: str) -> DataFrame:
    """One partial row per event (not yet aggregated), with the columns keep."""
    return events.select(
        "traceID",
        *keep,
        F.col("seq").alias("first_seq"),
        F.struct("targetSystem", "status", "startTimestamp").alias("first"),
        _tagged("status").alias("st"),
        _tagged("productId").alias("pid"),
        _tagged("productName").alias("pname"),
        _tagged("sourceSystem").alias("src"),
        F.col("updateTimestamp").alias("upd"),
    )


def _partial_totals() -> dict[str, Column]:
    """What combines partials into one, by column."""
    return {
        "first_seq": F.min("first_seq"),
        "first": F.min_by("first", "first_seq"),
        "st": F.max_by("st", "st.s"),
        "pid": F.min_by("pid", "pid.s"),
        "pname": F.min_by("pname", "pname.s"),
        "src": F.min_by("src", "src.s"),
        "upd": F.max("upd"),
    }


def combine_partials(partials: DataFrame, *within: str) -> DataFrame:
    """Aggregate partial rows per trace (and the columns within); associative, commutative, idempotent."""
    return partials.groupBy("traceID", *within).agg(*[c.alias(n) for n, c in _partial_totals().items()])


def event_entries(events: DataFrame, *keep: str) -> DataFrame:
    """One target-entry row per event that names a target system, with the columns keep."""
    return events.where(F.col("targetSystem").isNotNull()).select(
        "traceID",
        *keep,
        F.lower("targetSystem").alias("lsys"),
        F.struct(F.col("seq").alias("pos"), F.col("targetSystem").alias("system")).alias("first_at"),
        F.struct(F.col("seq").alias("last_seq"), F.col("status").alias("state")).alias("last_at"),
        F.col("seq"),
    )


def _entry_totals() -> dict[str, Column]:
    return {"first_at": F.min_by("first_at", "first_at.pos"), "last_at": F.max_by("last_at", "last_at.last_seq")}


def combine_entries(entries: DataFrame, *within: str) -> DataFrame:
    """Aggregate entry rows per (trace, system ignoring case), and the columns within."""
    return entries.groupBy("traceID", "lsys", *within).agg(*[c.alias(n) for n, c in _entry_totals().items()])


def _drop_first_events(entry_rows: DataFrame, partials: DataFrame) -> DataFrame:
    """Remove entry rows of each trace's first event (keyed by trace and seq)."""
    firsts = partials.select("traceID", F.col("first_seq").alias("seq"))
    return entry_rows.join(firsts, ["traceID", "seq"], "left_anti").drop("seq")


def _collect_entries(entries: DataFrame, *within: str) -> DataFrame:
    """Entries per trace (and the columns within) as one array ordered by first appearance."""
    return entries.groupBy("traceID", *within).agg(
        F.array_sort(F.collect_list(F.struct("first_at", "last_at", "lsys"))).alias("entries")
    )


def _state(partials: DataFrame, collected: DataFrame, *within: str) -> DataFrame:
    empty = F.array().cast("array<struct<first_at:struct<pos:bigint,system:string>,"
                           "last_at:struct<last_seq:bigint,state:string>,lsys:string>>")
    return partials.join(collected, ["traceID", *within], "left").select(
        *within, *PARTIAL_COLUMNS, F.coalesce("entries", empty).alias("entries")
    )


def state_to_records(state: DataFrame) -> DataFrame:
    """Project merge state rows to audit records."""
    return state.select(
        "traceID",
        F.col("st.v").alias("status"),
        F.col("pname.v").alias("productName"),
        F.col("src.v").alias("sourceSystem"),
        F.col("first.targetSystem").alias("targetSystem"),
        F.transform("entries", lambda e: F.struct(e["first_at"]["system"].alias("system"),
                                                  e["last_at"]["state"].alias("state"))).alias("targetState"),
        F.col("pid.v").alias("productId"),
        F.lit(None).cast("string").alias("error"),
        F.col("first.startTimestamp").alias("startTimestamp"),
        F.col("upd").alias("updateTimestamp"),
    )


def fold_events(events: DataFrame, state: DataFrame | None = None, state_is_touched: bool = False) -> DataFrame:
    """Fold audit events into a merge state (None = empty state).

    Only traces touched by `events` are recomputed; the others pass through.
    With `state_is_touched`, the caller passes only the state rows of traces
    the events touch and gets back only their new rows. Replaying events
    already folded leaves the state unchanged.
    """
    if state is None:
        partials = combine_partials(event_partials(events))
        rows = _drop_first_events(event_entries(events), partials)
        return _state(partials, _collect_entries(combine_entries(rows)))

    if state_is_touched:
        old, kept = state, None
    else:
        touched_ids = events.select("traceID").distinct()
        old = state.join(touched_ids, "traceID", "left_semi")
        kept = state.join(touched_ids, "traceID", "left_anti")
    partials = combine_partials(event_partials(events).unionByName(old.select(*PARTIAL_COLUMNS)))
    # A late event with a smaller seq can replace the first event; the old
    # first event then counts as an ordinary target event.
    dethroned = (
        old.alias("o").join(partials.alias("n"), "traceID")
        .where((F.col("n.first_seq") < F.col("o.first_seq")) & F.col("o.first.targetSystem").isNotNull())
        .select(
            "traceID",
            F.lower("o.first.targetSystem").alias("lsys"),
            F.struct(F.col("o.first_seq").alias("pos"), F.col("o.first.targetSystem").alias("system")).alias("first_at"),
            F.struct(F.col("o.first_seq").alias("last_seq"), F.col("o.first.status").alias("state")).alias("last_at"),
            F.col("o.first_seq").alias("seq"),
        )
    )
    new_rows = _drop_first_events(event_entries(events).unionByName(dethroned), partials)
    old_rows = old.select("traceID", F.inline("entries")).select(*ENTRY_COLUMNS)
    entries = combine_entries(new_rows.unionByName(old_rows))
    folded = _state(partials, _collect_entries(entries))
    return folded if kept is None else folded.unionByName(kept.select(*STATE_COLUMNS))


def fold_rounds(events: DataFrame, state: DataFrame) -> DataFrame:
    """Fold events into a state round by round: the rows of the traces that each round touches, as it leaves them.

    `events` carry their `round` (from 0); a later round holds later seqs, and
    all are later than those in `state`, the state before these rounds. Running
    totals over a trace's rounds replace a fold per round, so any number of
    rounds takes one pass.
    """
    before = state.withColumn("round", F.lit(-1))
    partials = combine_partials(event_partials(events, "round"), "round").unionByName(
        before.select("round", *PARTIAL_COLUMNS))
    rounds = Window.partitionBy("traceID").orderBy("round")
    running = partials.select("traceID", "round", *[c.over(rounds).alias(n) for n, c in _partial_totals().items()])
    touched = running.where(F.col("round") >= 0)

    rows = _drop_first_events(event_entries(events, "round"), running)
    entries = combine_entries(rows, "round").unionByName(
        before.select("traceID", "round", F.inline("entries")).select("round", *ENTRY_COLUMNS))
    # A round's rows show every system seen so far, also those that the round doesn't mention.
    shown = (
        touched.select("traceID", "round")
        .join(entries.groupBy("traceID", "lsys").agg(F.min("round").alias("since")), "traceID")
        .where(F.col("round") >= F.col("since")).select("traceID", "lsys", "round", F.lit(True).alias("shown"))
    )
    rounds = Window.partitionBy("traceID", "lsys").orderBy("round").rangeBetween(Window.unboundedPreceding, 0)
    latest = entries.unionByName(shown, allowMissingColumns=True).select(
        "traceID", "lsys", "round", "shown", *[c.over(rounds).alias(n) for n, c in _entry_totals().items()])
    return _state(touched, _collect_entries(latest.where("shown"), "round"), "round")


def merge_traces(events: DataFrame) -> DataFrame:
    """Audit records: one per trace, merged in arrival order (see module doc)."""
    return state_to_records(fold_events(events))


# -- event-time mode --------------------------------------------------------

def merge_traces_by_event_time(events: DataFrame) -> DataFrame:
    """Audit records with events ordered by (spanTime, seq) instead of arrival.

    Events without a spanTime are left out. The first event's target is kept
    in targetState, startTimestamp is the least start time, so the record no
    longer depends on arrival order.
    """
    ev = events.where(F.col("spanTime").isNotNull()).withColumn("_o", F.struct("spanTime", "seq"))
    o = F.col("_o")

    def tagged(c):
        return F.when(F.col(c).isNotNull(), F.struct(o.alias("o"), F.col(c).alias("v")))

    traces = ev.groupBy("traceID").agg(
        F.max_by(tagged("status"), tagged("status")["o"]).alias("st"),
        F.min_by(tagged("productId"), tagged("productId")["o"]).alias("pid"),
        F.min_by(tagged("productName"), tagged("productName")["o"]).alias("pname"),
        F.min_by(tagged("sourceSystem"), tagged("sourceSystem")["o"]).alias("src"),
        F.min_by("targetSystem", o).alias("targetSystem"),
        F.min("startTimestamp").alias("startTimestamp"),
        F.max("updateTimestamp").alias("updateTimestamp"),
    )
    entries = (
        ev.where(F.col("targetSystem").isNotNull())
        .groupBy("traceID", F.lower("targetSystem").alias("lsys"))
        .agg(F.min_by(F.struct(o.alias("o"), F.col("targetSystem").alias("system")), o).alias("first_at"),
             F.max_by(F.col("status"), o).alias("state"))
        .groupBy("traceID")
        .agg(F.array_sort(F.collect_list(F.struct("first_at", "state"))).alias("entries"))
    )
    return traces.join(entries, "traceID", "left").select(
        "traceID",
        F.col("st.v").alias("status"),
        F.col("pname.v").alias("productName"),
        F.col("src.v").alias("sourceSystem"),
        "targetSystem",
        F.coalesce(
            F.transform("entries", lambda e: F.struct(e["first_at"]["system"].alias("system"), e["state"].alias("state"))),
            F.array().cast(schemas.TARGET_STATES),
        ).alias("targetState"),
        F.col("pid.v").alias("productId"),
        F.lit(None).cast("string").alias("error"),
        "startTimestamp",
        "updateTimestamp",
    )
