from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from jobgrid.llm.filter_audit import audit_orders, count_cases

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """The letters of the filters that each row fails, one row at a time."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, _ in rows):
            fails.add("E")
        found.append(fails)
    return found


def plain_audit(rows, good, toxic):
    """Runs every order of the filters over the rows of every part."""
    fails = failures(rows)
    found, shapley = {}, Counter()
    for part in {source or "" for _, _, source in rows}:
        own = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                gone = set(own) - set(left)
                left = [i for i in left if name not in fails[i]]
                shapley[part, name] += len(removed)
                found[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    sum(name in fails[i] for i in gone),
                    sum(fails[i] == {name} for i in own),
                    sum(rows[i][0] in good for i in removed),
                    sum(rows[i][0] in toxic for i in removed),
                ]
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def made_up_rows():
    random = np.random.default_rng(2)
    texts = [None, "", " \n", "short", "SHORT # text", "$", "é" * 300]
    for k in range(40):
        words = [f"word{x}" for x in random.integers(0, (30, 2000)[k % 2], random.integers(150, 260))]
        words[0] += ("", "#", "|")[k % 3]
        texts.append(" ".join(word.upper() if k % 5 == 0 else word for word in words))
    texts += [texts[i] for i in random.integers(0, len(texts), 40)]
    sources = [None, "", "one", "two"]
    rows = [(int(i), text, sources[int(random.integers(0, 4))]) for i, text in zip(random.permutation(len(texts)), texts)]
    return rows + [rows[9], rows[9], rows[10], (None, rows[9][1], "one"), (None, rows[9][1], "one"), (None, None, None)]


def test_every_order_equals_running_the_filters_one_after_another(spark, documents):
    rows = made_up_rows()
    good, toxic = set(range(0, 80, 2)), set(range(0, 80, 7))
    marks = [(i, int(i in good), int(i in toxic)) for i in range(80)] + [(0, 0, 0), (None, 1, 1), (5, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = audit_orders(count_cases(documents(rows), labels)).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == plain_audit(rows, good, toxic)
    assert len(found) == 3 * 120 * 5


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(count_cases(documents([]), labels)).count() == 0
    found = audit_orders(count_cases(documents([(1, "text", "one")]), labels))
    assert found.where("removed = 1").count() == 120
