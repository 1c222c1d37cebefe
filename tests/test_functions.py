"""Column functions on odd inputs (values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spanaudit.functions import audit_time_text, body_flag, parse_span_time, span_time_text, trace_id_b64, trace_id_hex


def test_trace_id_hex(spark):
    cases = {
        "AAAAAAAAAAAAAAAAAAAAAQ==": "00000000000000000000000000000001",
        "QUJD": "414243", "QUI": "4142", "QQ==": "41",
        "QQ=": None, "QUJDR": None, "%%%%": None, "": None, "QUJ D": None, "QUJD\n": None, "QQ-_": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "b string")
    got = {r.b: r.h for r in df.select("b", trace_id_hex("b").alias("h")).collect()}
    assert got == {**cases, None: None}


def test_trace_id_round_trip(spark):
    df = spark.createDataFrame([("00ff10ab" * 4,), ("0123456789abcdef",)], "h string")
    assert all(r.h == r.back for r in df.select("h", trace_id_hex(trace_id_b64("h")).alias("back")).collect())


def test_parse_span_time(spark):
    ms = dt.datetime(2024, 5, 6, 0, 0, 46, 25000)
    cases = {
        "2024-05-06T00:00:46.025Z": ms,
        "2024-05-06T00:00:46.025999Z": ms,
        "2024-05-06T02:00:46.025+02:00": ms,
        "2024-05-06T00:00:46Z": ms.replace(microsecond=0),
        "2024-05-06 00:00:46": None, "05/06/2024 00:00": None, "1715000000000000": None,
        "yesterday": None, "": None, "2024-02-30T00:00:46Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_span_time("s").alias("t")).collect()}
    assert got == cases


def test_time_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 6, 1, 2, 3, 456789),)], "t timestamp")
    r = df.select(audit_time_text("t").alias("a"), span_time_text("t").alias("s")).first()
    assert r.a == "2024-05-06T01:02:03.456+0000"
    assert r.s == "2024-05-06T01:02:03.456Z"


def test_body_flag(spark):
    bodies = ['{"fail": true}', '{"fail": "TRUE"}', '{"fail": "true"}', '{"fail": 1}', '{"fail": "yes"}',
              '{"fail": ""}', '{"fail": null}', '{}', '{"fail": false}', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.f for r in df.select(body_flag(F.from_json("body", "map<string,string>"), "fail").alias("f")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]
