import re

from pyspark.sql import functions as F

from logferry.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "the quick brown fox jumps over one lazy dog near the old river bank"


def plain(text, items, n=10):
    """(words, covered words, items) straight from the definition."""
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    words, covered, found = WORD.findall(low(text)), set(), set()
    for item, passage in items:
        known = WORD.findall(low(passage))
        k = min(n, len(known))
        for i in range(len(known) - k + 1) if k else ():
            for j in range(len(words) - k + 1):
                if words[j : j + k] == known[i : i + k]:
                    covered |= set(range(j, j + k))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(covered), sorted(found)


ITEMS = [(1, PASSAGE), (20, "Short item, four"), (3, PASSAGE[10:] + " and more words"), (4, ""), (5, None), (None, "No Name Here"), (20, "é ü 9")]
DOCS = [
    (0, None), (1, ""), (2, PASSAGE), (3, "Before. " + PASSAGE.upper().replace(" ", ", ") + "! After"),
    (4, "short; ITEM -- four short item four"), (5, " ".join(PASSAGE.split()[:9])), (6, "x" * 100_000), (7, "no name here É é ü 9"),
    (8, (PASSAGE + " ") * 40), (9, "the the the river old"), (None, PASSAGE), (2, PASSAGE),
]


def frames(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in DOCS], "doc_id long, text string, n_words int")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_hits_match_definition(spark):
    docs, items = frames(spark)
    want = sorted(((i, *plain(t, ITEMS)) for i, t in DOCS), key=str)
    for block_chars in (50_000_000, 60):  # one scan, and several over blocks of the benchmark
        hits = decontaminate.benchmark_hits(docs, items, block_chars=block_chars).withColumn("hit", decontaminate.n_hit())
        assert sorted(((r.id, r.n_words, r.hit, r["items"]) for r in hits.collect()), key=str) == want


def test_drop_and_cut(spark):
    docs, items = frames(spark)
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 5, 6, 9, None}
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, items).where("doc_id is not null").collect()}
    assert cut[3] == "Before. ! After" and cut[2] == "" and cut[0] is None and cut[5] == DOCS[5][1]
    again = decontaminate.benchmark_hits(spark.createDataFrame(list(cut.items()), "doc_id long, text string"), items)
    assert again.where(F.size("starts") > 0).count() == 0


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert decontaminate.benchmark_hits(docs.where("false"), items).count() == 0
    assert decontaminate.benchmark_hits(docs, items.where("false")).where("size(starts) > 0").count() == 0
