from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from jobgrid.llm import repeats, textbytes
from jobgrid.llm.repeats import without_repeats


def plain(rows, reach):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    counts = Counter(data[p : p + reach] for _, data in texts for p in range(len(data) - reach + 1))
    expected = []
    for i, data in texts:
        gone = [False] * len(data)
        for p in range(len(data) - reach + 1):
            if counts[data[p : p + reach]] > 1:
                gone[p : p + reach] = [True] * reach
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        expected.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(expected)


def corpus(seed):
    draw = random.Random(seed)

    def text(n):
        return "".join(draw.choice("abcdefghijklmnop é") for _ in range(n))

    passages = [text(draw.choice((150, 199, 200, 201, 260, 700))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 199), (3, "y" * 200), (4, "z" * 201), (5, "ab " * 400), (6, text(100) + "c " * 150), (7, "c " * 90)]
    for _ in range(60):
        parts = [draw.choice(passages)[draw.choice((0, 0, 1, 30)) :] if draw.random() < 0.5 else text(draw.randint(0, 400)) for _ in range(5)]
        rows.append((len(rows), "".join(parts)))
    rows += [(len(rows), rows[20][1]), (len(rows) + 1, rows[20][1])]
    return [(i, t, None) for i, t in rows]


def test_removes_what_plain_search_finds(spark, documents):
    rows = corpus(1)
    found = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in without_repeats(documents(rows)).collect()]
    assert sorted(found) == plain(rows, 200)
    assert without_repeats(documents([])).count() == 0


def test_rows_without_an_id(spark, documents):
    shared = corpus(4)[30][1][:50] + "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    texts = [f"first {shared} one", f"second {shared} two", f"second {shared} two", "alone", None]
    found = without_repeats(documents([(None, t, None) for t in texts])).collect()
    expected = [r[1:] for r in plain([(i, t, None) for i, t in enumerate(texts)], 200)]
    assert all(r[0] is None for r in found)
    assert sorted((*r[1:4], bytes(r[4])) for r in found) == sorted(expected) and max(e[1] for e in expected) > 200


def test_long_texts_in_parts_give_the_same_strings(monkeypatch):
    """Phrases may end at a part's border, but cover each string once with its trigger."""
    data = pa.array([t for _, t, _ in corpus(2)] + ["".join(t or "" for _, t, _ in corpus(3))])

    def strings():
        return sorted((t, s + i, g) for p in repeats.phrases(data, 200) for t, s, n, g in zip(p.text, p.start, p.length, p.trigger) for i in range(n))

    whole = strings()
    monkeypatch.setattr(repeats, "SLICE_BYTES", 3000)
    monkeypatch.setattr(textbytes.text_slices, "__defaults__", (3000,))
    assert strings() == whole and len({w[:2] for w in whole}) == len(whole)
