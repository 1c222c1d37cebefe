"""Normalise Spark and DuckDB result rows so they can be compared as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import Row


def _norm(v, json_text=False):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalise(rows, json_columns=()):
    out = []
    for r in rows:
        values = list(r.asDict().items()) if isinstance(r, Row) else list(r.items())
        out.append(tuple(_norm(v, json_text=k in json_columns) for k, v in values))
    return out


def spark_rows(df, json_columns=()):
    return normalise(df.collect(), json_columns)


def duck_rows(con, sql, json_columns=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return normalise([dict(zip(names, row)) for row in cur.fetchall()], json_columns)


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
