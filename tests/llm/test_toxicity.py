import random

import pytest
from pyspark.sql import functions as F

from featherlens.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; the toxic ones hold one of two made-up insults with changing endings."""
    random.seed(8)
    words = ["".join(random.choices(["ba", "ne", "ti", "lo", "ru", "ka"], k=random.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(400):
        text = random.choices(words, k=40)
        if i % 4 == 0:
            text[random.randrange(40)] = random.choice(["grumpf", "zwockel"]) + random.choice(["", "s", "ed", "ish"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled.filter("doc_id < 250"))


def test_held_out_texts(labelled, model):
    rows = toxicity_scores(labelled.filter("doc_id >= 250"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)


def test_gapped_insults(spark, model):
    rows = spark.createDataFrame([(1, "bane g.r.u.m.p.f tilo"), (2, "bane gruumpff tilo"), (3, "bane tilo")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(rows, model).collect()}
    assert min(scores[1], scores[2]) > 5 * scores[3]


def test_odd_rows(odd_docs, no_docs, labelled, model):
    rows = toxicity_scores(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert drop_toxic(odd_docs, model).columns == odd_docs.columns and toxicity_scores(no_docs, model).count() == 0
    for some in (labelled.limit(0), labelled.filter("toxic = 0"), labelled.withColumn("toxic", F.lit(None).cast("int"))):
        assert toxicity_scores(odd_docs, fit_toxicity(some)).filter("score between 0 and 1").count() == odd_docs.count()


def test_phrases_of_harmless_words(spark):
    """Made-up texts, toxic by a phrase whose words all stand in clean texts too, or by an insult of three letters."""
    random.seed(5)
    words = ["".join(random.choices(["ba", "ne", "ti", "lo", "ru", "ka"], k=random.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(900):
        text = random.choices(words, k=40)
        for word in random.sample(["melt", "like", "cheese"], 2):
            text[random.randrange(20)] = word
        at = random.randrange(20, 36)
        if i % 6 == 0:
            text[at:at + 2] = ["melt", "cheese"]
        elif i % 6 == 1:
            text[at:at + 3] = ["melt", random.choice(words), "cheese"]
        elif i % 6 == 2:
            text[at] = "zix"
        rows.append((i, " ".join(text), int(i % 6 < 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.filter("doc_id < 600"))
    got = toxicity_scores(table.filter("doc_id >= 600"), model).collect()
    assert sum(r.score >= 0.7 for r in got if r.toxic) >= 0.9 * sum(r.toxic for r in got)
    assert sum(r.score >= 0.7 for r in got if not r.toxic) <= 0.03 * len(got)
