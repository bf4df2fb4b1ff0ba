"""Column helpers on small built rows, including the odd forms."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from streamlens.functions.casting import ZONELESS_FRACTION, ZONELESS_SPACE, parse_time, to_int_truncated, utc_date, utc_hour
from streamlens.functions.json import field_types, object_fields, parse_object, to_json_object
from streamlens.functions.text import is_blank, normalize_upper


def test_int_reading_forms(spark):
    cases = {"134": 134, "134.6": 134, " 7 ": 7, "-12.9": -12, "0": 0, "12,5": None, "abc": None,
             "n/a": None, "": None, "1e3": None, "99999999999": None, None: None, ".5": 0}
    df = spark.createDataFrame([(k,) for k in cases], "raw STRING")
    got = {r.raw: r.v for r in df.select("raw", to_int_truncated("raw").alias("v")).collect()}
    assert got == cases


def test_time_forms(spark):
    utc = dt.timezone.utc
    rows = [("2026-03-03T13:56:47.056Z",), ("2026-03-03 16:25:33.502",), ("2026-03-03 16:25:33",),
            ("04/03/2026 01:56",), ("2026-02-30 00:00:00",), ("2026-03-03T16:25:33+02:00",), (None,), ("yesterday",)]
    df = spark.createDataFrame(rows, "t STRING")
    out = df.select("t", parse_time(F.col("t"), zoneless=ZONELESS_FRACTION, zoned=True).alias("ts"),
                    parse_time(F.col("t"), zoneless=ZONELESS_SPACE).alias("strict"),
                    parse_time(F.col("t"), zoneless=None, date_only=True).alias("day")).collect()
    by = {r.t: r for r in out}
    assert by["2026-03-03T13:56:47.056Z"].ts == dt.datetime(2026, 3, 3, 13, 56, 47, 56000)
    assert by["2026-03-03 16:25:33.502"].ts == dt.datetime(2026, 3, 3, 16, 25, 33, 502000)
    assert by["2026-03-03 16:25:33.502"].strict is None
    assert by["2026-03-03 16:25:33"].strict == dt.datetime(2026, 3, 3, 16, 25, 33)
    assert by["2026-03-03T16:25:33+02:00"].ts == dt.datetime(2026, 3, 3, 14, 25, 33)
    for bad in ("04/03/2026 01:56", "2026-02-30 00:00:00", None, "yesterday"):
        assert by[bad].ts is None
    assert utc is not None


def test_utc_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 3, 23, 59, 59),)], "ts TIMESTAMP")
    r = df.select(utc_hour("ts").alias("h"), utc_date("ts").alias("d")).first()
    assert r.h == dt.datetime(2026, 3, 3, 23, 0) and r.d == dt.date(2026, 3, 3)


def test_object_fields_is_strict(spark):
    # Made-up payloads for the test: a comment, single quotes, NaN, an array, a cut-off text.
    texts = ['{"a": "1", "TimeStamp": "x"}', '{"a": "1", // note\n "b": 2}', "{'a': '1'}", '{"a": NaN}',
             "[1, 2]", '{"a": "1", "TimeSt', "", None, '{"a": 12, "b": null, "a": "3"}']
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    got = [r.m for r in df.select(object_fields("v").alias("m")).collect()]
    assert got[0] == {"a": "1", "TimeStamp": "x"}
    assert got[1:8] == [None] * 7
    entries = df.where(F.col("v").startswith('{"a": 12')).select(F.explode(object_fields("v"))).collect()
    assert [(e.key, e.value) for e in entries] == [("a", "12"), ("b", None), ("a", "3")]


def test_object_fields_keep_text_as_written(spark):
    # Made-up payloads: colons and numbers inside strings, nested numbers, escapes, junk behind the object.
    texts = {
        '{"s1":"84","note":":5, ok","x":1.50}': {"s1": "84", "note": ":5, ok", "x": "1.50"},
        '{"s1":-0.0,"n":{"k":[1.50,-0,2e5]}}': {"s1": "-0.0", "n": '{"k":[1.50,-0,2e5]}'},
        '{"a\\"b" : 7.10 , "c":"\\\\"}': {'a"b': "7.10", "c": "\\"},
        '{"a":1.5}]': None, '{"a":1.5},{"b":2}': None, '{1.5:2}': None, '{"a":01.5}': None, '{"a":1.}': None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "v STRING")
    assert {r.v: r.m for r in rows.select("v", object_fields("v").alias("m")).collect()} == texts


def test_parse_object_keeps_rows(spark):
    df = spark.createDataFrame([('{"c": "x", "f": "12", "t": "y"}',), ('{"c": "x", "f": 12.5}',), ("",),
                                ('{"c": "x", "f": 7, "extra": 1}',)], "v STRING")
    got = df.select(parse_object("v", "c STRING, f INT, t STRING").alias("p")).select("p.*").collect()
    assert [tuple(r) for r in got] == [("x", None, "y"), ("x", None, None), (None, None, None), ("x", 7, None)]


def test_json_object_leaves_out_nulls(spark):
    df = spark.createDataFrame([("company", None, 3)], "topic STRING, company STRING, employees INT")
    assert df.select(to_json_object("topic", "company", "employees")).first()[0] == '{"topic":"company","employees":3}'


def test_names_normalised(spark):
    decomposed = unicodedata.normalize("NFD", "Partido \u00d1and\u00fa ")
    assert len(decomposed) > len("Partido \u00d1and\u00fa ")
    df = spark.createDataFrame([(decomposed,), ("  partido ñandú",), ("\t",), (None,)], "p STRING")
    out = df.select(normalize_upper("p").alias("n"), is_blank("p").alias("b")).collect()
    assert out[0].n == out[1].n == "PARTIDO ÑANDÚ"
    assert [r.b for r in out] == [False, False, True, True]


def test_reshape_helpers(spark):
    from streamlens.operators.reshape import apply_stages, explode_fields, keyed_messages, unpivot_columns

    wide = spark.createDataFrame([("t1", "134", None)], "TimeStamp STRING, `Lvl_03_o(52)_18` STRING, `Prs(2)` STRING")
    long = unpivot_columns(wide, ["TimeStamp"], ["Lvl_03_o(52)_18", "Prs(2)"]).collect()
    assert sorted((r.signal_key, r.value) for r in long) == [("Lvl_03_o(52)_18", "134"), ("Prs(2)", None)]
    payloads = spark.createDataFrame([('{"a": "1", "TimeStamp": "x"}',)], "v STRING")
    fields = explode_fields(payloads, object_fields("v"), skip=["TimeStamp"]).collect()
    assert [(r.field, r.raw) for r in fields] == [("a", "1")]
    staged = apply_stages(wide, lambda d: d.withColumn("n", F.lit(1)), lambda d: d.where("n = 1"))
    assert staged.count() == 1
    msg = keyed_messages(spark.createDataFrame([("press", 134, None)], "name STRING, value INT, plant STRING"), "name")
    assert msg.first().asDict() == {"key": "press", "value": '{"name":"press","value":134}'}


def test_topic_pattern_prefix_and_whole_name_match(spark):
    from streamlens.sources.topics import literal_prefix, select_topic_pattern

    assert literal_prefix("topic_x.*") == "topic_x"
    assert literal_prefix("topic_xy*") == "topic_x"
    assert literal_prefix("a|b") == "" and literal_prefix(".*x") == ""
    topics = ["topic_x", "topic_x1", "topic_x10", "old_topic_x1", "Topic_X1", "topic_y1", "topic_x3"]
    df = spark.createDataFrame([(t,) for t in topics], "topic STRING")
    assert sorted(r.topic for r in select_topic_pattern(df, "topic_x.*").collect()) == [
        "topic_x", "topic_x1", "topic_x10", "topic_x3"]


def test_lookup_and_struct_helpers(spark, scratch):
    import json as _json

    from streamlens.operators.reshape import add_constant, flatten_struct, pick_fields
    from streamlens.sources.tables import load_lookup

    schema = "signalKey STRING, signalName STRING, plant STRING"
    docs = spark.createDataFrame([('{"signalKey": "s1", "signalName": "press", "plant": "P1"}',),
                                  ('{"signalKey": "s2", "signalName": "temp"}',)], "doc STRING")
    from_column = load_lookup(spark, docs, schema, column="doc")
    assert sorted((tuple(r) for r in from_column.collect()), key=str) == [("s1", "press", "P1"), ("s2", "temp", None)]

    path = f"{scratch}/lookup"
    spark.createDataFrame([(_json.dumps({"signalKey": "s3", "signalName": "flow", "plant": "P2"}, indent=2),)],
                          "value STRING").coalesce(1).write.text(path)
    assert [tuple(r) for r in load_lookup(spark, path, schema).collect()] == [("s3", "flow", "P2")]

    nested = spark.createDataFrame([("t", ("a", 1))], "topic STRING, p STRUCT<company: STRING, employees: INT>")
    assert flatten_struct(nested, "p").columns == ["company", "employees"]
    assert pick_fields(nested, "p", ["employees"], keep=["topic"]).first().asDict() == {"topic": "t", "employees": 1}
    assert add_constant(nested, "tag", "landed").first().tag == "landed"


def test_type_counts_land_as_one_json_file(spark, sf001, scratch):
    import os

    from streamlens.jobs import aircraft

    counts = aircraft.aircraft_type_counts(spark, sf001, work=scratch)
    folder = f"{scratch}/counts".removeprefix("file:")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1 and parts[0].endswith(".json")
    assert counts.agg({"count": "sum"}).first()[0] == spark.read.parquet(f"{sf001}/aircraft_rows.parquet").count()


def test_payloads_hold_exactly_one_object_and_keep_their_digits(spark):
    from streamlens.functions.casting import to_int_truncated
    from streamlens.functions.json import object_fields
    # Made-up payloads, some of them deliberately broken.
    cases = {
        '{"a":0.0004}': "0.0004", '{"a":12345678.5}': "12345678.5", '{"a": 1.50 }': "1.50", '{"a":"1"}': "1",
        '{"a":"1"} // c': None, '{"a":"1"} xyz': None, '{"a":"1"}{"b":"2"}': None, '{"a":"1"},{"a":"2"}': None,
        "": None, "[]": None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    got = {r.text: r.a for r in rows.select("text", object_fields("text")["a"].alias("a")).collect()}
    assert got == cases
    numbers = {"0.9999999999999999999": 0, "-0.5": 0, "134.6": 134, ".5": 0, "x": None}
    rows = spark.createDataFrame([(text,) for text in numbers], "text string")
    assert {r.text: r.n for r in rows.select("text", to_int_truncated("text").alias("n")).collect()} == numbers


def test_table_streams_read_folders_and_single_files(spark, scratch):
    from streamlens.sources.tables import read_table_stream
    rows = spark.range(100).repartition(4)
    rows.write.parquet(f"{scratch}/many.parquet")
    rows.write.parquet(f"{scratch}/other.parquet")
    stream = read_table_stream(spark, scratch, "many")
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/ck").format(
        "parquet").option("path", f"{scratch}/out").start()
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 100


def test_field_types_tell_numbers_text_and_nesting_apart(spark):
    rows = {
        '{"a":1,"b":-2,"c":"1","d":null,"e":true,"f":{"x":1.5},"g":[]}': dict(
            a="integer", b="integer", c="string", d="null", e="boolean", f="object", g="array"),
        '{"a":1.0,"b":1e3,"c":"x: 1.5, ","d":7,"e":123456789012345678901234567890123456789012}': dict(
            a="decimal", b="decimal", c="string", d="integer", e="integer"),
        '{"e":123456789012345678901234567890123456789012}': dict(e="integer"),
        '{"a":1,"a":2}': dict(a="integer"),
        "{}": {}, "": None, "[1]": None, '{"a":1} x': None, "{'a':1}": None,
    }
    df = spark.createDataFrame([(text,) for text in rows], "v STRING").select("v", field_types("v").alias("t"))
    got = {r.v: None if r.t is None else [tuple(f) for f in r.t] for r in df.collect()}
    assert got == {text: None if want is None else list(want.items()) for text, want in rows.items()}
