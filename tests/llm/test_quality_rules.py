from __future__ import annotations

import re
from collections import Counter

import numpy as np

from jobgrid.llm.quality_rules import learn_accuracies, probability_free, score_documents, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix strong potions in old kettles near our house"

# Made-up texts, some of them deliberately spoilt.
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c d e",
    "a b c d e a b c d e",
    "a a a a a a",
    "x a b c d e y a b c d e z a b c d e",
    "same line\nsame line\nother\n\n \nsame line\r\nsame line ",
    "#*$%&|<> A<B ||     ÄÖ 𝒳𝒴 é́",
    f"\n{PROSE}  {PROSE[4:]}\n",
    " ".join(f"word{i % 7000}" for i in range(20_000)),
]


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_signs": len(re.findall(r"[!-/:-@\[-`{-~]", text)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_measures_equal_a_plain_count(spark, documents):
    rows = [(i, text, None) for i, text in enumerate(TEXTS)] + [(None, "a b", None), (3, "one", None)]
    found = [row.asDict() for row in text_measures(documents(rows)).collect()]
    expected = [{"doc_id": i, **measured(text)} for i, text, _ in rows]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_accuracies_are_learned_from_how_rules_agree(spark):
    rules = {"fault": {name: ("", "") for name in ("sharp", "fair", "blind")}}
    random = np.random.default_rng(3)
    free = random.random(20_000) < 0.7
    right = {"sharp": 0.95, "fair": 0.8, "blind": 0.5}
    columns = []
    for accuracy in right.values():
        vote = np.where(free == (random.random(len(free)) < accuracy), 1, -1)
        columns.append(np.where(random.random(len(free)) < 0.2, 0, vote))
    voted = spark.createDataFrame([tuple(map(int, row)) for row in zip(*columns)], "sharp int, fair int, blind int")
    model = learn_accuracies(voted, rules, tolerance=1e-4)
    assert abs(model["fault"] - 0.7) < 0.08
    for name in ("sharp", "fair"):
        assert max(abs(x - right[name]) for x in model[name]) < 0.12
    # A reliable rule outweighs two that are less so.
    row = spark.createDataFrame([(1, -1, -1)], "sharp int, fair int, blind int")
    assert row.select(probability_free(model, "fault", rules)).first()[0] > 0.5


def test_spoilt_texts_score_low_and_prose_high(spark, documents):
    words = PROSE.split()
    random = np.random.default_rng(5)
    prose = [" ".join(random.permutation(words * 3)) + "." for _ in range(600)]
    shouting = [" ".join(f"{w.upper()}!!" for w in text.split()) for text in prose[:60]]
    symbols = [" ".join(f"{w}###" for w in text.split()) for text in prose[60:120]]
    stuck = [" ".join([words[i % len(words)]] * (60 + i)) for i in range(60)]
    spoilt = shouting + symbols + stuck
    rows = [(i, text, None) for i, text in enumerate(prose + spoilt)]
    quality = {row["doc_id"]: row["quality"] for row in score_documents(documents(rows)).collect()}
    assert [i for i in range(600) if quality[i] < 0.5] == []
    assert [i for i in range(600, len(rows)) if quality[i] > 0.5] == []


def test_empty_table(spark, documents):
    assert score_documents(documents([])).count() == 0
