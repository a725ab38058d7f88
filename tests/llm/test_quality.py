import math
import random

from logferry.llm import quality


def corpus(seed, n):
    """Made-up documents: good ones of plain words, bad ones shouting or with an insult."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ka", "to", "mi", "re") for b in ("lo", "na", "si") for c in ("", "n", "r", "sh")]
    rows = []
    for i in range(n):
        text, good = [rng.choice(words) for _ in range(rng.randint(20, 80))], rng.random() < 0.7
        if not good:
            text = [w.upper() + "!!" for w in text] if rng.random() < 0.5 else [*text, "nitwit"]
        rows.append((i, " ".join(text), f"host{i % 5}", "a" if i % 2 else "b", good))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1, 1500)
    df = spark.createDataFrame([(*r[:4], 0.0) for r in rows], "doc_id long, text string, source string, lang string, score double")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] < 700] + [(None, True), (3, None)], "doc_id long, good boolean")
    model = quality.fit(df, labels)
    scores = {r.id: r.score for r in quality.score(df, model).collect()}
    right = [(scores[r[0]] >= 0.5) == r[4] for r in rows if r[0] >= 700]
    assert sum(right) / len(right) > 0.97
    kept = quality.keep_good(df, labels)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_sites_are_shrunk_by_their_size(spark):
    model = quality.Model({"good": 4.0, "bad": -4.0}, 0.0)
    rows = [(f"{kind} text", host, "p") for host, n, kind in (("clean", 300, "good"), ("junk", 300, "bad"), ("small", 1, "bad")) for _ in range(n)]
    rows += [("plain", host, "p") for host in ("clean", "junk", "small")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string, lang string")
    plain = {r.id: r for r in quality.score(df, model).collect()}
    clean, junk, small = (plain[i].score for i in range(601, 604))
    assert junk < small < clean and junk < 0.1 and clean > 0.9
    assert all(r.evidence == model.logit(rows[i][0]) for i, r in plain.items())


def test_scores_match_a_plain_version(spark):
    """Means over all other documents of the host and of the path, one document at a time."""
    rng = random.Random(6)
    model = quality.Model({"good": 2.0, "bad": -2.5, "fair": 0.5}, 0.1)
    rows = [(i, rng.choice(["good", "bad", "fair", "none"]), f"h{min(int(rng.expovariate(0.4)), 8)}", rng.choice("ab")) for i in range(300)]
    rows += [(900, "bad", "alone", "a"), (901, "good", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    p = {r[0]: 1 / (1 + math.exp(-model.logit(r[1]))) for r in rows}
    logit = lambda x: math.log(x / (1 - x))
    overall = sum(p.values()) / len(p)

    def weight(groups, above):
        n, k = sum(map(len, groups.values())), len(groups)
        mean = {g: sum(v) / len(v) for g, v in groups.items()}
        within = sum((x - mean[g]) ** 2 for g, v in groups.items() for x in v) / (n - k)
        between = sum(len(v) * (mean[g] - above(g)) ** 2 for g, v in groups.items()) / (k - 1)
        spread = (between - within) / ((n - sum(len(v) ** 2 for v in groups.values()) / n) / (k - 1))
        return within / spread if spread > 0 else 1e12

    hosts, paths = {}, {}
    for i, _, host, path in rows:
        hosts.setdefault(host, []).append(p[i])
        paths.setdefault((host, path), []).append(p[i])
    of_host = weight(hosts, lambda g: overall)
    of_path = weight(paths, lambda g: (sum(hosts[g[0]]) + of_host * overall) / (len(hosts[g[0]]) + of_host))
    for r in quality.score(df, model).collect():
        _, text, host, path = next(x for x in rows if x[0] == r.id)
        above = (sum(hosts[host]) - p[r.id] + of_host * overall) / (len(hosts[host]) - 1 + of_host)
        site = (sum(paths[host, path]) - p[r.id] + of_path * above) / (len(paths[host, path]) - 1 + of_path)
        assert math.isclose(r.score, 1 / (1 + math.exp(-(model.logit(text) + logit(site) - logit(overall)))), rel_tol=1e-6)
        if r.id >= 900:
            assert math.isclose(r.score, p[r.id], rel_tol=1e-6)


def test_contradicting_labels_are_left_out(spark):
    df = spark.createDataFrame([(1, "x", "h", "p"), (2, "y", "h", "p")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, True), (1, False), (2, False), (2, False)], "doc_id long, good boolean")
    assert quality.fit(df, labels).bias < 0  # only the bad label of document 2 is left


def test_odd_rows_and_missing_labels(spark):
    df = spark.createDataFrame([(1, None, None, None), (2, "", "h", None), (None, "x " * 90_000, "h", "p"), (2, "", "h", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert quality.keep_good(df, labels).count() == 4
    assert all(math.isfinite(r.score) for r in quality.score(df, quality.fit(df, labels)).collect())
    assert quality.keep_good(df.where("false"), labels).collect() == []
