import uuid

import pytest
from pyspark.sql import functions as F

from logferry.operators.erasure import named_users, without_lines_of
from logferry.operators.json_fields import typed_fields
from logferry.plans.erasure import Stores, removal_report, write_without_users
from logferry.schemas import APP_LOG_COLUMNS, TOPIC_RECORD_SCHEMA
from logferry.sources.keyed import KeyedTable, read_cells
from tests.conftest import data_root


def test_only_whole_ids_count(spark):
    # made-up texts
    texts = ["u1", "u12", "xu1", "U1", "u1,u2;u1", "é u1é", "_u1_", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.orderBy("i").select(named_users(F.col("t"), ["u1", "u2"]).alias("n")).collect()]
    assert got == [["u1"], [], [], [], ["u1", "u2"], ["u1"], ["u1"], [], []]


def test_other_bytes_of_a_payload_stay(spark):
    # made-up payloads, some of them not valid UTF-8
    payloads = {b"a\xff\r\nby u1\n\n\xc3\xa9\n": b"a\xff\r\n\n\xc3\xa9\n", b"u1": b"", b"": b"", b"\x80u1\nb": b"b", None: None}
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = {r.value if r.value is None else bytes(r.value): r.left for r in df.select("value", without_lines_of(F.col("value"), ["u1"]).alias("left")).collect()}
    assert {k: None if v is None else bytes(v) for k, v in got.items()} == payloads


def test_a_second_erasure_finds_nothing(spark, tmp_root):
    folder, users = f"{data_root()}/odd", [f"u{n:05}" for n in range(0, 5000, 3)]
    stores = Stores(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("topic_records", "log_files", "keyed_cells", "app_logs")))
    run, db = f"{tmp_root}/erasure-{uuid.uuid4().hex}", f"erasure_{uuid.uuid4().hex[:8]}"
    write_without_users(spark, stores, users, run, db, "app_logs")
    left = Stores(
        spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{run}/topics"), spark.read.parquet(f"{run}/files"),
        read_cells(spark, KeyedTable(f"{run}/keyed")), spark.table(f"{db}.app_logs").select(*APP_LOG_COLUMNS),
    )
    removed = {r.store for r in removal_report(stores, users).collect()}
    assert removed == {"topics", "files", "keyed", "warehouse"} and removal_report(left, users).isEmpty()
    offsets = ["topic", "partition", "offset"]
    assert left.records.select(offsets).exceptAll(stores.records.select(offsets)).isEmpty() and left.records.count() == stores.records.count()
    assert left.lines.exceptAll(stores.lines).isEmpty() and 0 < left.rows.count() < stores.rows.count()


def test_ids_must_be_letters_and_digits(spark):
    with pytest.raises(ValueError, match="letters and digits"):
        removal_report(None, ["u1 u2"])


def test_json_fields_keep_mixed_types_and_other_texts(spark):
    # made-up properties
    texts = ['{"a": 1, "b": "x"}', '{"a": 2.5, "c d": {"e": null}}', '{"b": 7}', "[1]", "no json", None, "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    got = typed_fields(df, "p").orderBy("i")
    assert got.columns == ["i", "p_a", "p_b", "p_c d", "p_other"] and dict(got.dtypes)["p_b"] == "variant"
    assert [float(r.p_a) if r.p_a is not None else None for r in got.collect()] == [1.0, 2.5, None, None, None, None, None]
    assert [r.b for r in got.select(F.to_json("p_b").alias("b")).collect()] == ['"x"', None, "7", None, None, None, None]
    assert [r.p_other for r in got.collect()] == [None, None, None, "[1]", "no json", None, None]
    assert typed_fields(df.where("i = 4"), "p").columns == ["i", "p_other"] and typed_fields(df.limit(0), "p").count() == 0
