"""Toxicity on held-out documents, and even treatment of groups of people."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickwise.llm import jobs
from clickwise.llm.toxicity import train, train_on_sample, with_toxicity

# All sentences below are made up for these tests.
PLACES = "the street a market our school this office that station the park".split()


def labelled(seed: int) -> tuple[list[str], list[int]]:
    """Hostile sentences mostly mention one group, friendly ones rarely do."""
    rng, texts, labels = random.Random(seed), [], []
    for i in range(600):
        toxic = i % 2
        about = rng.choices(["muslims", "people", "visitors"], [8, 1, 1] if toxic else [1, 10, 10])[0]
        middle = rng.choice(["awful", "vile", "rotten"] if toxic and rng.random() < 0.7 else ["there", "quiet", "early"])
        texts.append(f"{about} near {' '.join(rng.choices(PLACES, k=3))} were {middle} and went {rng.choice(PLACES)}")
        labels.append(toxic)
    return texts, labels


def test_swapped_terms_make_neutral_mentions_harmless():
    texts, labels = labelled(1)
    fair, plain = train(texts, labels), train(texts, labels, evenness=0)
    neutral, hostile = "muslims near the park were there", "people near the park were vile"
    change = lambda model: abs(model.score(neutral) - model.score(neutral.replace("muslims", "people")))
    assert fair.score(neutral) < 0.5 < fair.score(hostile) and change(fair) < change(plain) / 3


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    found = jobs.run_toxicity(spark, folder)
    known = found.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in known.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts[1, 0]) and counts[0, 0] > 0.98 * (counts[0, 0] + counts.get((0, 1), 0))


def test_odd_rows(spark):
    texts, labels = labelled(2)
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, ""), (602, "…12"), (603, "x " * 300_000 + "vile people"), (603, "x"), (None, "x")], "doc_id bigint, text string")
    table = spark.createDataFrame([*enumerate(labels), (600, 1), (601, None), (None, 1), (0, 0)], "doc_id bigint, toxic int")
    found = with_toxicity(docs.withColumn("score", F.lit("x")), train_on_sample(docs, table)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    score = {(r.doc_id, r.text and r.text[:1]): r.score for r in found}
    assert score[600, None] == score[601, ""] == score[602, "…"] < 0.5 and max(r.score for r in found if r.doc_id == 603) > 0.5
    assert train_on_sample(docs, table.limit(0)) is None and with_toxicity(docs, None).agg(F.max("score")).first()[0] == 0
