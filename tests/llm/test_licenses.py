import random
import re
import textwrap

from logferry.llm import licenses


def named(sentence):
    return sentence.replace(licenses.ANY, "Example Labs, Inc")


def scan(spark, texts, **rules):
    df = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    return [r.licenses for r in licenses.scan(df, **rules).orderBy("id").collect()]


def test_every_way_to_state_a_license_is_found(spark):
    texts, want = [], []
    for name, ways in licenses.RULES.items():
        for sentences in ways:
            sentences = [named(s) for s in sentences]
            body = "\n".join(sentences)
            texts += [f"Some title\n{body}\nMore text here.", f"Intro. {'  '.join(sentences).upper() if 'SPDX' not in body else body}"]
            texts.append("\n".join(" * " + x for x in textwrap.wrap(" ".join(sentences), 60)))
            texts.append("Other words stand here. ".join(["", *(s + " " for s in sentences)]))
            want += [[name]] * 4
    got = scan(spark, texts)
    assert [(t[:80], g) for t, g in zip(texts, got)] == [(t[:80], w) for t, w in zip(texts, want)]


def test_order_and_parts_matter(spark):
    first, second = licenses.RULES["MIT"][3]
    assert scan(spark, [f"{second}\n{first}", first, second, None, "", " \n", "license " * 50_000, "Released under the MIT License. " * 500]) == [[]] * 7 + [["MIT"]]
    both = "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."
    assert scan(spark, [both]) == [["MIT", "CC-BY-NC-4.0"]]
    assert scan(spark, []) == []


def plain(text, rules=licenses.RULES):
    """Sentence by sentence, without Spark."""
    norm = lambda s: re.sub(r"[\W_]+", " ", s.lower()).strip()
    sentences = [norm(s) for s in re.split(r"(?<=[.;:!?])(?<!\b[vV]\.)(?<!Identifier:)\s+|\n", text)]

    def holds(way):
        rest = iter(sentences)
        return all(any(re.fullmatch(norm(w).replace(norm(licenses.ANY), ".+"), s) for s in rest) for w in way)

    found = [name for name, ways in rules.items() if any(map(holds, ways))]
    return [name for name in found if not any(short == name and long in found for long, short in licenses.INCLUDES.items())]


def test_matches_a_plain_matcher(spark):
    rng = random.Random(9)
    sentences = [named(s) for ways in licenses.RULES.values() for way in ways for s in way]
    long_rules = [[named(s) for s in way] for ways in licenses.RULES.values() for way in ways if len(way) > 1]
    texts = []
    for _ in range(300):
        parts = rng.sample(sentences, rng.randrange(4)) + ["Some other words."] * 2
        for way in rng.sample(long_rules, 2):
            parts += way if rng.random() < 0.5 else way[::-1]
        if rng.random() < 0.5:
            rng.shuffle(parts)
        texts.append("\n".join(parts))
    assert [sorted(found) for found in scan(spark, texts)] == [sorted(plain(t)) for t in texts]


def test_own_rules(spark):
    own = {"House": [["Use it as you like,", f"says {licenses.ANY}."], ["House licence 1.0"]]}
    texts = ["House licence 1.0", "Released under the MIT License.", "Use it as you like,\nsays the editor of this page."]
    assert scan(spark, texts, rules=own, includes={}) == [["House"], [], ["House"]]


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string").select("doc_id", "text")
    plan = licenses.scan(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
