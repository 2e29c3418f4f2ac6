"""Groups of documents whose sets of word n-grams are similar, by PartEnum signatures.

Two sets of Jaccard similarity t or more, of sizes up to m, differ in at
most k = 2m(1 - t) / (1 + t) n-grams.  When the domain of n-grams is cut
into k + 1 + e parts, two such sets agree in more than e parts.  Each set
therefore gets one signature per part: a hash of what it holds there.
Sets of similar size share the same cut; a set takes part in the cut of
its own size band and of the next.  Parts in which a set holds nothing
give no signature.  Few sets have more than e of these; such a set is cut
again in another way, and so is every set that agrees with it in empty
parts only, since that takes more than e as well.

Identical sets count once, and ``grouping`` decides which sets that share a
signature are compared in full.  Most similar sets share several signatures,
so each set can do without its commonest ones when the last pairs are formed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.llm.grouping import linked_groups, shared_signatures
from jobgrid.llm.textbytes import mixed, span_hashes, text_slices, word_spans
from jobgrid.operators.common import stored

_STEP = np.uint64(0xD6E8FEB86659FD93)
_KEPT_PRINTS = 1_000_000


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its word n-grams.

    A text with fewer words gives one hash of them all; one without words
    gives none.
    """
    for _, bounds, data in text_slices(column):
        low, starts, ends = word_spans(data, bounds)
        (hashes,) = span_hashes(low, starts, ends)
        grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            grams = grams * _STEP + hashes[i : i + len(grams)]
        grams = mixed(grams)
        first = np.searchsorted(starts, bounds)
        for begin, end in zip(first[:-1], first[1:]):
            if end - begin >= words:
                yield np.unique(grams[begin : end - words + 1])
            elif end > begin:
                whole = np.uint64(end - begin)
                for h in hashes[begin:end]:
                    whole = np.multiply(whole, _STEP, dtype=np.uint64) + h
                yield mixed(np.array([whole]))
            else:
                yield np.zeros(0, np.uint64)


@lru_cache(maxsize=None)
def _band_ends(percent: int, up_to: int) -> list[int]:
    """Sizes at which bands end (exclusive): a similar set lies in the same band or a neighbouring one."""
    ends = [1]
    while ends[-1] <= up_to:
        ends.append(ends[-1] * 100 // percent + 1)
    return [*ends, ends[-1] * 100 // percent + 1]


def _differing(percent: int, most: int) -> int:
    """In how many n-grams two similar sets of up to ``most`` n-grams can differ."""
    return 2 * most * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def _parts(percent: int, least: int, most: int) -> tuple[int, int]:
    """Into how many parts to cut the domain for sets of ``least`` to ``most`` n-grams, and how many may be empty.

    No parts are needed where only identical sets are similar.
    """
    differing = _differing(percent, most)
    # Empty parts of the smallest sets: their expected number and three deviations more.
    expected = (differing + 2) * math.exp(-least / (differing + 2))
    empty = 1 + int(expected + 3 * math.sqrt(expected)) if differing > 10 else 1
    return (differing + 1 + empty if differing else 0), empty


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets of at least ``percent`` similarity, but not identical, share one."""
    ends = _band_ends(percent, 1 << len(grams).bit_length())
    band = int(np.searchsorted(ends, len(grams), "right"))
    found = []
    for cut in (band, band + 1):
        number, empty = _parts(percent, ends[max(0, cut - 2)], ends[cut] - 1)
        parts, values = np.uint64(number), grams
        for again in range(32 if number else 0):
            # Part numbers follow the order of the values, so each part is a stretch of them.
            part = ((values >> np.uint64(32)) * parts) >> np.uint64(32)
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            held = np.add.reduceat(values, begins)
            signed = mixed(held ^ mixed(part[begins] + np.uint64((cut << 40) + (again << 32))))
            # The last bit tells which of the set's two cuts it is.
            found.append((signed & ~np.uint64(1)) | np.uint64(cut & 1))
            if number - len(begins) <= empty:
                break
            values = np.sort(mixed(values + np.uint64(1)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _signed(value: np.ndarray) -> pa.Array:
    return pa.array(value.view(np.int64))


def _print_of(grams: np.ndarray) -> np.uint64:
    """A 64-bit fingerprint of a whole set."""
    return mixed(np.array([np.add.reduce(mixed(grams + _STEP), dtype=np.uint64)]))[0]


def _described(documents: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, print)`` for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(g), _print_of(g)) for g in ngram_sets(batch.column(1), words)]
            sizes, prints = (np.array([s[i] for s in sets], t) for i, t in ((0, np.int64), (1, np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), _signed(prints)], ["doc_id", "n_shingles", "print"])

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, print long")


def _signed_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(signature, print)`` of every set; copies read by one task give theirs once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            prints, signs = [], []
            for grams in ngram_sets(batch.column(1), words):
                own = _print_of(grams)
                if not len(grams) or int(own) in seen:
                    continue
                if len(seen) >= _KEPT_PRINTS:
                    seen.clear()
                seen.add(int(own))
                signs.append(signatures(grams, percent))
                prints.append(np.full(len(signs[-1]), own, np.uint64))
                if len(signs) >= 2_000:
                    yield pa.RecordBatch.from_arrays([_signed(np.concatenate(c)) for c in (signs, prints)], ["signature", "print"])
                    prints, signs = [], []
            if signs:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(c)) for c in (signs, prints)], ["signature", "print"])

    return documents.mapInArrow(sign, "signature long, print long")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """``(id, grams)`` for every row."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.view(np.int64) for g in ngram_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.list_(pa.int64()))], ["id", "grams"])

    return documents.mapInArrow(write, "id long, grams array<long>")


def outline(grams: np.ndarray, percent: int, cut: int) -> np.ndarray:
    """The set as a row of bits: each n-gram flips one, so two outlines differ in no more bits than the sets in n-grams.

    Sixteen bits for each n-gram in which similar sets of this cut may differ
    leave few flips that undo each other.
    """
    ends = _band_ends(percent, 1 << len(grams).bit_length())
    longs = _differing(percent, ends[cut] - 1) // 4 + 1
    bits = (((grams >> np.uint64(32)) * np.uint64(64 * longs)) >> np.uint64(32)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * longs).astype(np.uint8) & 1).view(np.int64)


def least_shared(grams: np.ndarray, percent: int, cut: int) -> int:
    """How many signatures of this cut the set shares at least with every set that is similar but not identical.

    They agree in all parts but those that hold one of the n-grams in which
    they differ; only what is empty in this set gives no signature.
    """
    ends = _band_ends(percent, 1 << len(grams).bit_length())
    number, _ = _parts(percent, ends[max(0, cut - 2)], ends[cut] - 1)
    filled = len(np.unique(((grams >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)))
    largest = min(ends[cut] - 1, len(grams) * 100 // percent)
    return max(1, filled - (len(grams) + largest) * (100 - percent) // (100 + percent))


def _outlines(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, cut, shared, outline)`` for both cuts of every set; ``cut`` is its last bit, ``shared`` as in ``least_shared``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, held in zip(*batch.columns):
                grams = held.values.to_numpy().view(np.uint64)
                ends = _band_ends(percent, 1 << len(grams).bit_length())
                band = int(np.searchsorted(ends, len(grams), "right"))
                rows += [(number.as_py(), cut & 1, least_shared(grams, percent, cut), outline(grams, percent, cut)) for cut in (band, band + 1)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "cut", "shared", "outline"])

    return sets.select("id", "grams").mapInArrow(draw, "id long, cut long, shared long, outline array<long>")


def _rarest(members: DataFrame, outlines: DataFrame) -> DataFrame:
    """``members`` with their ``outline``, without those under signatures that their set can do without.

    All sets rank signatures alike, the commonest first.  Of ``shared`` common
    ones the rarest comes at place ``shared`` or later in both sets, so two
    similar sets still meet there.
    """
    commonest = Window.partitionBy("id", "cut").orderBy(F.desc("items"), "signature")
    placed = members.withColumn("cut", F.col("signature").bitwiseAND(1)).withColumn("place", F.row_number().over(commonest))
    return placed.join(outlines, ["id", "cut"]).where("place >= shared").drop("place", "shared")


def _may_be_similar(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """False for sets whose sizes are too far apart, or whose outlines differ in more bits than similar sets can in n-grams."""
    sizes = (a("n") * 100 >= b("n") * percent) & (b("n") * 100 >= a("n") * percent)
    flips = F.zip_with(a("outline"), b("outline"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(flips, F.lit(0), lambda total, n: total + n)
    return sizes & (differing * (100 + percent) <= (a("n") + b("n")) * (100 - percent))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` that are similar enough."""
    left, right = (sets.select(F.col("id").alias(side), F.col("grams").alias(f"{side}_grams")) for side in ("src", "dst"))
    common = F.size(F.array_intersect("src_grams", "dst_grams"))
    either = F.size("src_grams") + F.size("dst_grams") - F.col("common")
    return (
        pairs.join(left, "src").join(right, "dst").withColumn("common", common)
        .where(100 * F.col("common") >= percent * either).select("src", "dst")
    )


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per input row.

    Documents link when the intersection of their n-gram sets is at least
    ``percent`` of the union.  ``component_id`` is the smallest ``doc_id``
    reachable by links, the document's own included.  NULL texts and texts
    without words have no n-grams and link with nothing.  Rows that share a
    ``doc_id`` should share their text.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    described = stored(_described(texts, words))
    distinct = described.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"))
    shared = shared_signatures(_signed_sets(texts, words, percent), "print")
    members = stored(shared.join(distinct, "print").select("signature", "id", "n").distinct())
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(_sets(texts.join(involved, "doc_id").dropDuplicates(["doc_id"]), words))
    groups = linked_groups(
        members,
        lambda pairs: _links(pairs, sets, percent),
        lambda a, b: _may_be_similar(a, b, percent),
        lambda rest: _rarest(rest, _outlines(sets, percent)),
    )
    component = F.coalesce("component", "id", "doc_id")
    return (
        described.join(distinct.select("print", "id"), "print", "left")
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4, percent=85)
