from __future__ import annotations

import random
import re

import numpy as np

from jobgrid.llm.ngram_join import _band_ends, _rarest, least_shared, outline, signatures, similar_groups


def plain_groups(rows, words, percent):
    sets = {}
    for i, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {(i, len(sets[i]), root[i]) for i in sets}


def test_groups_equal_all_pairs(spark, documents):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = [(0, None, None), (1, "", None), (2, " \t", None), (3, "One two", None), (4, "one  TWO", None), (5, "É x y z", None), (6, "é x y z", None)]
    for _ in range(40):
        base = [draw.choice(vocabulary) for _ in range(draw.choice((5, 9, 14, 30, 80, 300)))]
        for _ in range(draw.choice((1, 2, 6, 25))):
            text = list(base)
            for _ in range(draw.randint(0, 1 + len(text) // 25)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(text[draw.randint(0, 1) :]), None))
    for words, percent in ((4, 85), (5, 80)):
        found = {tuple(r) for r in similar_groups(documents(rows), words, percent).collect()}
        expected = plain_groups(rows, words, percent)
        assert found == expected


def test_similar_sets_share_a_signature():
    random = np.random.default_rng(2)
    for _ in range(3000):
        size, percent = int(random.integers(6, 120)), int(random.choice([80, 85]))
        common = int(np.ceil(size * percent / 100))
        a = random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        b = a.copy()
        other = int(random.integers(0, size - common + 1))
        b = np.append(a[: size - other], random.integers(0, 1 << 63, int(random.integers(0, 8)), dtype=np.uint64))
        if len(b) != size or other:
            if 100 * (size - other) >= percent * (size + len(b) - (size - other)):
                assert np.intersect1d(signatures(np.sort(a), percent), signatures(np.sort(b), percent)).size


def test_similar_sets_share_as_many_signatures_as_promised():
    random = np.random.default_rng(6)
    more = 0
    for _ in range(2000):
        size, percent = int(random.integers(6, 400)), int(random.choice([80, 85]))
        grams = random.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
        lost = int(random.integers(0, size * (100 - percent) // 100 + 1))
        won = int(random.integers(0, (size - lost) * 100 // percent - size + 1)) if (size - lost) * 100 // percent >= size else 0
        a, b = np.sort(grams[:size]), np.sort(grams[lost : size + won])
        if not lost + won or 100 * (size - lost) < percent * (size + won):
            continue
        bands = [int(np.searchsorted(_band_ends(percent, 1 << len(x).bit_length()), len(x), "right")) for x in (a, b)]
        common = np.intersect1d(signatures(a, percent), signatures(b, percent))
        for cut in {bands[0], bands[0] + 1} & {bands[1], bands[1] + 1}:
            promised = max(least_shared(x, percent, cut) for x in (a, b))
            assert np.count_nonzero(common & np.uint64(1) == np.uint64(cut & 1)) >= promised
            more += promised > 1
    assert more > 500


def test_sets_meet_under_their_rarest_common_signature(spark):
    # Both sets are under 0, 2 and 4, of which 4 is the rarest.  The first one knows only that similar sets share two signatures with it.
    rows = [(i, s, items) for i in (1, 2) for s, items in ((0, 900), (2, 70), (4, 2))] + [(1, 6, 70), (2, 1, 900)]
    members = spark.createDataFrame(rows, "id long, signature long, items long")
    outlines = spark.createDataFrame([(1, 0, 2, [7]), (2, 0, 3, [8]), (2, 1, 1, [9])], "id long, cut long, shared long, outline array<long>")
    found = {(r["id"], r["signature"], *r["outline"]) for r in _rarest(members, outlines).collect()}
    assert found == {(1, 2, 7), (1, 6, 7), (1, 4, 7), (2, 4, 8), (2, 1, 9)}


def test_outlines_differ_in_almost_as_many_bits_as_the_sets_in_ngrams():
    random = np.random.default_rng(4)
    for size, changed in ((8, 1), (40, 3), (1000, 60), (1000, 90), (60_000, 5_000)):
        a = random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        b = np.append(a[changed:], random.integers(0, 1 << 63, changed, dtype=np.uint64) * np.uint64(2))
        cut = next(c for c in range(1, 99) if _band_ends(85, 1 << size.bit_length())[c] > size)
        flipped = np.bitwise_count((outline(a, 85, cut) ^ outline(b, 85, cut)).view(np.uint64)).sum()
        assert flipped <= 2 * changed
        assert flipped >= 1.8 * changed or size < 1000


def test_empty_table(spark, documents):
    assert similar_groups(documents([])).count() == 0
