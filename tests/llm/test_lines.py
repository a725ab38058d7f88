import random
from collections import defaultdict

from logferry.llm import lines


def plain(rows, min_sites, short_min_sites):
    sites, first = defaultdict(set), {}
    norm = lambda x: " ".join(x.split()).lower()
    for i, text, site in rows:
        for line in (text or "").split("\n"):
            if i is not None and norm(line):
                if site is not None:
                    sites[norm(line)].add(site)
                first[norm(line)] = min(first.get(norm(line), i), i)
    gone = {k for k, s in sites.items() if len(s) >= (short_min_sites if len(k) < 16 else min_sites)}
    out = []
    for i, text, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if i is None or norm(x) not in gone or first[norm(x)] == i]
        out.append((i, None if kept is None else "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_exact_counts(spark):
    rng = random.Random(4)
    shared = [f"Shared line number {k}" for k in range(40)]  # line k stands on about k sites
    shared += [f"Read more {k}" for k in range(40)]
    rows = []
    for i in range(400):
        own = [f"own line {i} {j}" for j in range(3)] + [s for k, s in enumerate(shared) if i % 40 < k % 40 and rng.random() < 0.9]
        rng.shuffle(own)
        rows.append((i, "\n".join(own + ["", "  short ", "SHARED  line number 39 "]), f"site{i % 40}"))
    rows += [(None, shared[39], "site1"), (900, None, "site2"), (901, "", None), (902, shared[38], None), (903, "long " * 50_000 + "\n" + shared[37], "site3")]
    df = spark.createDataFrame([(*r, "made up") for r in rows], "doc_id long, text string, source string, key string")
    got = lines.remove_boilerplate(df, min_sites=10, short_min_sites=30, removed_col="gone")
    assert got.columns == [*df.columns, "gone"]
    found = got.collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == plain(rows, 10, 30)
    texts = {r[0]: r[1] for r in rows}
    assert all(r.gone == texts[r.doc_id].count("\n") - r.text.count("\n") for r in found if r.text)


def test_short_lines_need_twice_the_sites(spark):
    rows = [(i, f"Read more\nSome own text {i}\n" + "Subscribe to our letter\nShare" * (i < 12), f"site{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(df, min_sites=10).collect()}
    assert got[0] == rows[0][1]  # the first place of each line
    assert got[5] == "Some own text 5\nShare" and got[20] == "Some own text 20\n"


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert lines.remove_boilerplate(df).collect() == []
