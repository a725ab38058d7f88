"""Properties of the parsing operators on generated payloads."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logferry.operators import parse
from logferry.operators import topics as topic_ops
from logferry.schemas import TOPIC_RECORD_SCHEMA
from tests import model

FIELD = st.text(alphabet="ab $|[]-é\r", max_size=4)
LINE = st.one_of(
    st.lists(FIELD, min_size=6, max_size=8).map(lambda f: "$".join(f)),
    st.lists(FIELD, min_size=6, max_size=8).map(lambda f: "[|]".join(f)),
    st.text(alphabet="ab$[|]\r ", max_size=12),
)
PAYLOAD = st.one_of(st.none(), st.lists(LINE, max_size=5).map(lambda ls: "\n".join(ls)), st.sampled_from(["", "\n", "\n\n", "x\n"]))


def _records(spark, payloads):
    rows = [
        (None, None if p is None else bytearray(p.encode("utf-8")), "t", 0, i, None, 0) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


@settings(max_examples=25, deadline=None)
@given(st.lists(PAYLOAD, min_size=1, max_size=12))
def test_valid_and_null_rows_make_up_all_lines(spark, payloads):
    lines = parse.payload_line_rows(_records(spark, payloads))
    keep = ["topic", "partition", "offset", "pos"]
    valid = parse.valid_records(lines, keep=keep).count()
    padded = parse.null_padded_records(lines, keep=keep)
    nulls = padded.where(F.col("logC0").isNull()).count()
    expected_lines = sum(len(model.lines(p)) for p in payloads)
    assert padded.count() == expected_lines == valid + nulls
    assert valid == sum(1 for p in payloads for l in model.lines(p) if len(model.fields(l)) == 7)


@settings(max_examples=20, deadline=None)
@given(st.lists(PAYLOAD, min_size=1, max_size=12))
def test_counts_match_quarantine_and_valid_lines(spark, payloads):
    records = _records(spark, payloads)
    counts = topic_ops.malformed_line_counts(records).collect()
    lines = parse.payload_line_rows(records)
    bad = parse.malformed_lines(lines, keep=["offset", "pos"]).count()
    if counts:
        (row,) = counts
        assert row["malformed"] == bad
        assert row["lines"] == sum(len(model.lines(p)) for p in payloads)
        assert row["null_payloads"] == sum(p is None for p in payloads)
