"""Each stage of the corpus pipeline on small made-up tables with odd rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_root):
    item = "which river runs through the old town and how long is it in miles"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_root}/tables/benchmark.parquet")
    # good texts are plain, bad ones shout
    labels = [(i, int(i % 3 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/tables/labels.parquet")
    return f"{tmp_root}/tables"


def plain_text(i):
    return " ".join(f"word{(i * 37 + k * k) % 211}" for k in range(40))


def documents(spark):
    rows = [(i, plain_text(i) if i % 3 else f"BUY NOW!!! CHEAP!!! {i} " * 5) for i in range(300)]
    rows += [(None, plain_text(1)), (None, None), (400, None), (401, ""), (402, "long " * 60_000), (5, plain_text(900)), (5, plain_text(5))]
    rows += [(500, plain_text(7)), (7, plain_text(901)), (501, "so " + "which river runs through the old town and how long is it")]
    return spark.createDataFrame([(i, t, "en", f"site{(i or 0) % 4}", len(t or "")) for i, t in rows], SCHEMA)


def run(spark, folder, stage, docs):
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    return out, [(r.doc_id, r.text) for r in out.collect()] if "text" in out.columns else out.collect()


def test_filtering_stages_judge_each_row_by_its_text(spark, folder):
    docs = documents(spark)
    before = {(r.doc_id, r.text) for r in docs.collect()}
    out, kept = run(spark, folder, "quality classifier", docs)
    assert out.columns == docs.columns and {i for i, t in before - set(kept)} <= {i for i in range(0, 300, 3)}
    assert not any(t and t.startswith("BUY") for _, t in kept)

    _, kept = run(spark, folder, "SimHash near-dedup", docs)
    assert {t for _, t in kept if t} >= {t for i, t in before if t and i and i % 3}  # no text is lost altogether
    assert (500, plain_text(7)) not in kept and (7, plain_text(901)) in kept and kept.count((5, plain_text(5))) == 2

    _, kept = run(spark, folder, "benchmark decontamination", docs)
    assert before - set(kept) == {(501, "so which river runs through the old town and how long is it")}
    assert len(kept) == docs.count() - 1

    _, kept = run(spark, folder, "line dedup", docs)
    assert len(kept) == docs.count()


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents(spark).where("false"), folder).collect() == []


def test_all_stages_in_order(spark, folder, tmp_root):
    docs = documents(spark).where("doc_id is not null")
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert 501 not in ids and 500 not in ids and not ids & set(range(0, 300, 3)) and {1, 2, 4, 5, 7, 402} <= ids
