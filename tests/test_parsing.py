"""Line and field splitting, UTF-8 repair and row keys on hand-made cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logferry.functions.text import bad_utf8_sequences, decode_utf8, payload_lines, row_key, split_fields
from tests import model

# Lines and the fields they must give; None marks a malformed line (not seven fields).
FIELD_CASES = [
    ("a[|]b[|]c[|]d[|]e[|]f[|]g", ["a", "b", "c", "d", "e", "f", "g"]),
    ("a$b$c$d$e$f$g", ["a", "b", "c", "d", "e", "f", "g"]),
    ("a[|]b$c[|]d$e[|]f$g", ["a", "b", "c", "d", "e", "f", "g"]),
    ("a|b|c|d|e|f|g", None),
    ("a$b$c$d$e$f", None),
    ("a$b$c$d$e$f$g$h", None),
    ("a$b$c$d$e$f$", None),
    ("a$b$c$d$e$f$g$$", ["a", "b", "c", "d", "e", "f", "g"]),
    ("$$$$$$g", ["", "", "", "", "", "", "g"]),
    ("$$$$$$", None),
    ("", None),
    ("a[|]b[|]US$5[|]d[|]e[|]f[|]g", None),
    ("a[|]US$5[|]c[|]d[|]e[|]f", ["a", "US", "5", "c", "d", "e", "f"]),
    ("a$b$c$d$e$f$g\r", ["a", "b", "c", "d", "e", "f", "g\r"]),
    ("a$b$c$d$e$f$\r", ["a", "b", "c", "d", "e", "f", "\r"]),
    (" a $b$c$d$e$f$ ", [" a ", "b", "c", "d", "e", "f", " "]),
    ("é$日$c$d$e$f$g", ["é", "日", "c", "d", "e", "f", "g"]),
]

# Payloads and the lines they must give.
LINE_CASES = [
    ("A\nB", ["A", "B"]),
    ("A\n", ["A"]),
    ("A\n\n", ["A"]),
    ("A\n\nB", ["A", "", "B"]),
    ("\nA", ["", "A"]),
    ("", [""]),
    ("\n", []),
    ("\n\n", []),
    ("A\r\nB", ["A\r", "B"]),
    (None, []),
]


def test_field_cases(spark):
    df = spark.createDataFrame([(l,) for l, _ in FIELD_CASES], "line string")
    got = [r["f"] for r in df.select(split_fields("line").alias("f")).collect()]
    for (line, want), f in zip(FIELD_CASES, got):
        if want is None:
            assert len(f) != 7, line
        else:
            assert f == want, line


def test_line_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in LINE_CASES], "p string")
    got = [r["l"] or [] for r in df.select(payload_lines("p").alias("l")).collect()]
    assert got == [want for _, want in LINE_CASES]


def test_row_key_and_collision(spark):
    df = spark.createDataFrame([("a$b$c$d$e$f$g",), ("a-b$c$d$e$f$g$h",), ("a$b-c$d$e$f$g$h",)], "line string")
    keys = [r["k"] for r in df.select(row_key(split_fields("line")).alias("k")).collect()]
    assert keys[0] == "row-a-b-c-d-e-f-g"
    assert keys[1] == keys[2] == "row-a-b-c-d-e-f-g-h"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=20))
def test_utf8_repair_matches_python(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    got = df.select(decode_utf8("b").alias("t"), bad_utf8_sequences("b").alias("n")).collect()
    for b, r in zip(blobs, got):
        assert r["t"] == b.decode("utf-8", "replace")
        assert r["n"] == model.bad_sequences(b)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab$[|]\n\r é", max_size=30), min_size=1, max_size=15))
def test_lines_and_fields_match_python(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    fields = F.transform(payload_lines("p"), lambda l: split_fields(l))
    got = [r["f"] for r in df.select(fields.alias("f")).collect()]
    for p, f in zip(payloads, got):
        assert (f or []) == [model.fields(l) for l in model.lines(p)]


def test_null_bytes_decode_to_null(spark):
    df = spark.createDataFrame([(None,)], "b binary")
    r = df.select(decode_utf8("b").alias("t"), bad_utf8_sequences("b").alias("n")).first()
    assert r["t"] is None and r["n"] is None


def test_invalid_sequences_counted_per_maximal_subpart(spark):
    cases = {b"ab\xe9\xffcd": 2, b"\xed\xa0\x80x": 3, b"\xf0\x9f\x98": 1, b"ok\xef\xbf\xbd\xff": 1, b"\xae\xfb\xfb\xd0": 4}
    df = spark.createDataFrame([(bytearray(b),) for b in cases], "b binary")
    got = [r["n"] for r in df.select(bad_utf8_sequences("b").alias("n")).collect()]
    assert got == list(cases.values())
