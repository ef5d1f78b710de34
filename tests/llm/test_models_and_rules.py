"""Language, toxicity, source mixing and URL judgement on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm import language_id, mixing, toxicity, url_reputation

WORDS = {"en": "the and with house water there thing".split(), "de": "und der nicht schön straße ich über".split()}


def sentences(lang, count, draw):
    return [" ".join(draw.choice(WORDS[lang]) for _ in range(draw.randint(3, 40))) for _ in range(count)]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(sentences(lang, 150, draw), 1000 * len(lang + "x" * (lang == "de")))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(docs)
    tests = [(lang, t) for lang in WORDS for t in sentences(lang, 40, draw)] + [("und", None), ("und", ""), ("und", "123 !? €"), ("en", "the house " * 30_000)]
    frame = spark.createDataFrame(tests, "lang string, text string").select("lang", language_id.language(F.col("text"), network).alias("found"))
    found = frame.collect()
    assert sum(r.lang == r.found.lang for r in found) >= len(found) - 2
    assert all(r.found.lang == "und" and r.found.score == 0 for r in found if r.lang == "und")
    assert all(0 <= r.found.score <= 1 for r in found)
    nothing = language_id.train(docs.limit(0))
    assert frame.sparkSession.createDataFrame([("abc",)], "t string").select(language_id.language(F.col("t"), nothing)["lang"]).first()[0] == "und"


def test_gradients_match_finite_differences():
    import numpy as np

    draw = np.random.default_rng(8)
    shapes = [(2, 9, 256), (2, 9, 3), (2, 3, 1), (2, 7)]
    weights = [draw.normal(0, 0.5, s) for s in shapes]
    codes, wanted = draw.integers(97, 101, (6, 4)), np.array([0, 1, 1, 0])

    def loss(parts):
        network = language_id.Network(["a", "b"], *parts)
        chosen = network.probabilities(network.forward(codes))[:, wanted, np.arange(4)]
        return -np.log(chosen).mean()

    slopes = language_id.Network(["a", "b"], *weights).gradients(codes, wanted)
    for k, at in [(0, (0, 1, 98)), (0, (1, 7, 99)), (1, (0, 4, 2)), (1, (1, 8, 0)), (2, (1, 1, 0)), (3, (1, 4)), (3, (0, 6))]:
        up, down = [w.copy() for w in weights], [w.copy() for w in weights]
        up[k][at] += 1e-2
        down[k][at] -= 1e-2
        assert slopes[k][at] == pytest.approx((loss(up) - loss(down)) / 2e-2, rel=0.05, abs=2e-4)


def test_toxicity_learns_terms_and_their_meeting(spark):
    # Invented words: "blarg" alone and "group" alone are harmless, together they are not; "vilest" always is.
    draw, rows, labels = random.Random(9), [], []
    for i in range(1800):
        words = [f"w{draw.randrange(80)}" for _ in range(30)]
        extra = [[], ["blarg"], ["group"], ["blarg", "group"], ["vilest"]][i % 5]
        for word in extra:
            words.insert(draw.randrange(30), word)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 >= 3)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 1200"), marks)
    found = docs.where("doc_id >= 1200").join(marks, "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("w1 " * 100_000,)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("s"))
    assert all(0 <= r.s < 0.7 for r in odd.collect())
    nothing = toxicity.train(docs, marks.limit(0))
    assert docs.select(toxicity.toxicity(F.col("text"), nothing).alias("s")).agg(F.max("s")).first()[0] <= 0.5


def test_toxicity_learns_words_that_make_a_text_harmless(spark):
    # Invented words: "vilest" is an insult, unless "quoted" stands in the same text.
    draw, rows, labels = random.Random(4), [], []
    for i in range(1200):
        extra = [[], ["vilest"], ["vilest", "quoted"]][i % 3]
        words = [f"w{draw.randrange(80)}" for _ in range(30)] + extra
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
        labels += [(i, int(i % 3 == 1)), (i, 0)]  # two labels that disagree count as toxic
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 900"), marks)
    found = docs.where("doc_id >= 900").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 == 1) for r in found) >= 0.97 * len(found)


def test_mix_targets_and_copies(spark):
    sizes = {"a": 100, "b": 1000, "c": 4000, None: 900}
    rows = [(i, "w " * 10, source, 0) for n, (source, size) in enumerate(sizes.items()) for i in range(1000 * n, 1000 * n + size // 10)]
    rows += [(-1, None, "d", 0), (-2, " ", "d", 0), (None, "w " * 10, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    found = mixing.with_copies(docs, (5, 2, 1)).collect()
    total = 6010
    targets = {r.source: r.mix_target for r in found}
    # a is held at three times its size; b, c, d and the null source weigh 2, 1, 5 and 2, and d has nothing to give.
    assert targets["a"] == 300 and targets["d"] == 0
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["b"] == pytest.approx(targets[None]) and targets["b"] == pytest.approx(2 * targets["c"])
    for source, target in targets.items():
        taken = sum(r.mix_copies * r.mix_size for r in found if r.source == source)
        assert abs(taken - target) <= 0.15 * target + 30 and all(r.mix_copies <= 3 for r in found)
    again = mixing.with_copies(docs.repartition(3), (5, 2, 1)).agg(F.sum("mix_copies")).first()[0]
    assert again == sum(r.mix_copies for r in found)
    assert mixing.with_copies(docs.limit(0), (5, 2, 1)).count() == 0


def test_url_rules_and_reputation(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/"))
    urls = ["https://A.Example.ORG/es/1?x", "http://b.org/es/2#y", "http://notexample.org/es/", "ftp://x.com/de/", None, "no scheme", "http://x.com", "http://d.net/de/"]
    urls += [f"http://bad.com/de/{i}" for i in range(200)] + ["http://bad.com/en/1"] + [f"http://good.com/fr/{i}" for i in range(200)] + ["http://good.com/en/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(4)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("b.org", "/es/2", "org/", "allow"),
        ("notexample.org", "/es/", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"),
    ]
    assert all((found[i].host, found[i].path, found[i].rule) == ("", "", None) for i in (4, 5))
    assert found[208].verdict == "block" and found[409].verdict == "allow"
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0
