from __future__ import annotations

import random

from jobgrid.llm.toxicity import score_documents, train

#: Made-up insults; endings vary, so beginnings of words must count.
INSULTS = ("grobnik", "zulpert", "mivvash")


def corpus(seed, size):
    draw = random.Random(seed)
    rows = []
    for i in range(size):
        words = ["".join(draw.choices("abdeilnorst", k=draw.randint(2, 9))) for _ in range(draw.randint(20, 300))]
        toxic = draw.random() < 0.15
        if toxic:
            words[5:5] = [draw.choice(INSULTS) + draw.choice(("", "en", "a", "ische")) for _ in range(4)]
        rows.append((i, " ".join(words), None, int(toxic)))
    return rows


def test_held_out_accuracy(spark, documents):
    learned, unseen = corpus(1, 1500), corpus(2, 500)
    labels = spark.createDataFrame([(i, y) for i, _, _, y in learned if i % 2], "doc_id long, toxic int")
    model = train(documents([r[:3] for r in learned]), labels)
    scores = {r["doc_id"]: r["score"] for r in score_documents(documents([r[:3] for r in unseen]), model).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, _, y in unseen) >= 0.98 * len(unseen)
    odd = score_documents(documents([(1, None, None), (2, "", None), (3, "x" * 100_000, None), (3, "x", None)]), model).collect()
    assert len(odd) == 4 and all(0 <= r["score"] < 0.5 for r in odd)


def test_without_toxic_examples_all_is_clean(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = train(documents([(1, "a", None)]), labels)
    assert [r["score"] < 0.5 for r in score_documents(documents([(1, "a", None)]), model).collect()] == [True]
    assert score_documents(documents([]), model).count() == 0
