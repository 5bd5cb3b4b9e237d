"""What may and may not influence a fitted model.  All texts are made up for
the test, insults included."""

from __future__ import annotations

import random
import zlib

from hearth.llm import quality_model, quality_rules, toxicity

SCHEMA = "doc_id long, text string, lang string"


def _docs(spark, count: int = 240):
    chance = random.Random(8)
    words = ["".join(chance.choice("abcdeimnorstu") for _ in range(5)) for _ in range(300)]
    rows = []
    for k in range(count):
        text = [chance.choice(words[: 300 if chance.random() < 0.3 else 60]) for _ in range(chance.randint(30, 120))]
        rows.append((k, " ".join(text + ["zorkfool"] * (k % 2)), "en" if k % 3 else "xx"))
    return spark.createDataFrame(rows, SCHEMA)


def test_labels_of_held_out_documents_change_nothing(spark):
    docs = _docs(spark)
    held = lambda k: zlib.crc32(str(k).encode()) % 4 == 2
    scores = []
    for wrong in (0, 1):
        labels = spark.createDataFrame([(k, wrong if held(k) else k % 2) for k in range(240)], "doc_id long, mark int")
        toxic = toxicity.train(docs, labels, "mark", 40, (4, 2))
        good = quality_model.train(docs, labels, "mark", 40, (4, 2))
        scores.append(docs.select("doc_id", toxicity.toxicity_score(docs, toxic), quality_model.quality_score(docs, good)).orderBy("doc_id").collect())
    assert scores[0] == scores[1]


def test_distances_do_not_depend_on_the_files(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "LEAST_REFERENCE", 1000)
    docs = _docs(spark)
    one, many = ({r.doc_id: r.distance for r in quality_rules.judged(docs.repartition(n)).collect()} for n in (1, 13))
    assert one == many and all(one.values())
