"""Replay of the audit changelog: the record as it stood after each event.

A running aggregate per trace would put a whole trace into one window
partition. Instead every running value is a chunked prefix: rows are cut by
seq into pieces of about `chunk` events, each piece runs its own window, and
the values that earlier pieces of the same group ended with are carried in
(one small row per group and later piece). Any trace, however hot, is thus
spread over many tasks, and the work stays linear in the number of events
times the number of target systems of a trace. Borders are quantiles, so
pieces are as large where seq has wide gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.operators.merge import combine_entries, combine_partials, event_entries, event_partials

# Events, about, in a seq range replayed by one window partition.
DEFAULT_CHUNK = 1 << 20

_FIRST, _LAST, _MAX = "first", "last", "max"


def _running(kind: str, c: Column, w) -> Column:
    if kind == _FIRST:
        return F.first(c, ignorenulls=True).over(w)
    if kind == _LAST:
        return F.last(c, ignorenulls=True).over(w)
    return F.max(c).over(w)


def _borders(events: DataFrame, chunk: int) -> list[int]:
    """The seqs that cut events into pieces of about chunk events."""
    pieces = -(-events.count() // chunk)
    if pieces < 2:
        return []
    shares = [k / pieces for k in range(1, pieces)]
    return sorted(set(events.agg(F.percentile_approx("seq", shares, max(10_000, 10 * pieces))).first()[0]))


def _piece(seq: Column, borders: list[int], first: int = 0) -> Column:
    """The number of the piece that seq lies in, found by halving."""
    if not borders:
        return F.lit(first)
    mid = len(borders) // 2
    return (F.when(seq < F.lit(borders[mid]), _piece(seq, borders[:mid], first))
            .otherwise(_piece(seq, borders[mid + 1:], first + mid + 1)))


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == _FIRST:
        return F.coalesce(carry, within)
    if kind == _LAST:
        return F.coalesce(within, carry)
    return F.greatest(carry, within)


def chunked_prefix(rows: DataFrame, keys: list[str], order: list[str], specs: dict[str, tuple[str, str]],
                   borders: list[int]) -> DataFrame:
    """Add running aggregates over rows of the same `keys` ordered by `order`.

    `specs` maps an output name to (kind, input column) with kind first,
    last (non-null values) or max. `order[0]` must be the long `seq`; `borders`
    are the seqs at which later pieces begin.
    """
    df = rows.withColumn("_chunk", _piece(F.col(order[0]), borders))
    piece_w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    within_w = piece_w.rowsBetween(Window.unboundedPreceding, 0)
    within = df.select("*", *[_running(k, F.col(c), within_w).alias(f"_in_{n}") for n, (k, c) in specs.items()])
    if not borders:
        return within.select(*rows.columns, *[F.col(f"_in_{n}").alias(n) for n in specs])
    # The last row of a piece holds the piece's totals.
    ends = (df.select(*keys, "_chunk", F.lead(order[0]).over(piece_w).isNull().alias("_last"),
                      *[_running(k, F.col(c), within_w).alias(f"_tot_{n}") for n, (k, c) in specs.items()])
            .where("_last"))
    group_w = Window.partitionBy(*keys).orderBy("_chunk")
    carry_w = group_w.rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, "_chunk", F.lag("_chunk").over(group_w).isNotNull().alias("_later"),
                        *[_running(k, F.col(f"_tot_{n}"), carry_w).alias(f"_carry_{n}")
                          for n, (k, c) in specs.items()]).where("_later").drop("_later")
    joined = within.join(carry, [*keys, "_chunk"], "left")
    return joined.select(
        *rows.columns,
        *[_combine(k, F.col(f"_carry_{n}"), F.col(f"_in_{n}")).alias(n) for n, (k, c) in specs.items()],
    )


def audit_history(events: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per event: the audit record over the trace's events up to it."""
    borders = _borders(events, chunk)
    partials = combine_partials(event_partials(events)).select(
        "traceID", "first_seq", F.col("first.targetSystem").alias("targetSystem"),
        F.col("first.startTimestamp").alias("startTimestamp"))
    scalars = chunked_prefix(
        events.select("traceID", "seq", "status", "productId", "productName", "sourceSystem", "updateTimestamp"),
        ["traceID"], ["seq"],
        {
            "r_status": (_LAST, "status"),
            "r_productId": (_FIRST, "productId"),
            "r_productName": (_FIRST, "productName"),
            "r_sourceSystem": (_FIRST, "sourceSystem"),
            "r_update": (_MAX, "updateTimestamp"),
        },
        borders,
    )

    # Target entries of the whole trace (first event excluded) give each
    # system's position and spelling; a row shows the entries placed at or
    # before it, with the state of the system's latest event up to the row.
    rows = event_entries(events).join(partials.select("traceID", F.col("first_seq").alias("seq")),
                                      ["traceID", "seq"], "left_anti")
    entries = combine_entries(rows.drop("seq")).select(
        "traceID", "lsys", F.col("first_at.pos").alias("pos"), F.col("first_at.system").alias("system"))
    queries = (
        events.select("traceID", "seq").join(entries, "traceID")
        .where(F.col("pos") <= F.col("seq"))
        .select("traceID", "lsys", "seq", F.lit(1).alias("kind"), "pos", "system",
                F.lit(None).cast("struct<state:string>").alias("marker"))
    )
    markers = rows.select("traceID", "lsys", "seq", F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("system"),
                          F.struct(F.col("last_at.state").alias("state")).alias("marker"))
    states = chunked_prefix(queries.unionByName(markers), ["traceID", "lsys"], ["seq", "kind"],
                            {"latest": (_LAST, "marker")}, borders)
    arrays = (
        states.where(F.col("kind") == 1)
        .groupBy("traceID", "seq")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "system", F.col("latest.state").alias("state")))).alias("ts"))
    )
    empty = F.array().cast("array<struct<system:string,state:string>>")
    return (
        scalars.join(partials, "traceID", "left")
        .join(arrays, ["traceID", "seq"], "left")
        .select(
            "seq", "traceID",
            F.col("r_status").alias("status"),
            F.col("r_productName").alias("productName"),
            F.col("r_sourceSystem").alias("sourceSystem"),
            "targetSystem",
            F.coalesce(F.transform("ts", lambda e: F.struct(e["system"].alias("system"), e["state"].alias("state"))),
                       empty).alias("targetState"),
            F.col("r_productId").alias("productId"),
            F.lit(None).cast("string").alias("error"),
            "startTimestamp",
            F.col("r_update").alias("updateTimestamp"),
        )
    )
