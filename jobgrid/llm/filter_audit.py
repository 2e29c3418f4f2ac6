"""How quality filters interact: what each one removes in every order, and what it costs.

A document fails some of five filters or none, which makes 32 cases.  Spark
counts the documents of each part of the corpus by case; a part is then a
2 x 2 x 2 x 2 x 2 table, and every figure of the audit is a sum over it that
takes from each axis those that pass, those that fail, or all.  So all orders
of all filters are answered from one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: The filters by letter, as the condition to fail over the columns of ``_measured``; E fails copies of earlier documents.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}
#: Documents counted in each case: all, those of good quality, toxic ones.
COUNTS = ["docs", "good", "toxic"]

PASS, FAIL, ALL = [1, 0], [0, 1], [1, 1]
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _measured(documents: DataFrame) -> DataFrame:
    """What the filters look at, with a digest in place of the text."""
    trimmed = F.btrim("body", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    return (
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("body"))
        .select(
            "doc_id",
            "part",
            words.alias("words"),
            F.length("body").alias("n_chars"),
            F.length(F.regexp_replace("body", "[^A-Z]+", "")).alias("n_capitals"),
            F.col("body").rlike(r"[#$%&*|]").alias("has_symbol"),
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
        .withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
        .drop("words")
    )


def count_cases(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, cell, docs, good, toxic)``: documents of each part by the filters they fail.

    Bit i of ``cell`` is set if filter i fails.  NULL texts and sources count
    as empty.  A text is a copy if a smaller ``doc_id`` has the same one;
    without an ID a document is no copy and makes none.  Repeated rows count
    each time.  Where labels repeat, one that says good or toxic suffices.
    """
    own = [name for name in FILTERS if name != "E"]
    cell = sum((F.when(F.expr(FILTERS[name]), 1 << i).otherwise(0) for i, name in enumerate(own)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    rows = _measured(documents).select("doc_id", "part", "digest", cell.alias("cell"))
    rows = rows.groupBy("doc_id", "part", "digest", "cell").agg(F.count("*").alias("n")).join(marks, "doc_id", "left")

    # Copies of a text fail the same other filters, so a text held by very many documents is a few rows from here on.
    held = rows.groupBy("digest", "cell", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(
        F.sum("n").alias("docs"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
    )
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    held = held.withColumn("earliest", earliest).withColumn(
        "originals", F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.n")).otherwise(0)
    )
    cases = F.array(
        F.struct(F.col("cell").alias("cell"), F.col("originals").alias("n")),
        F.struct((F.col("cell") + (1 << len(own))).alias("cell"), (F.col("docs") - F.col("originals")).alias("n")),
    )
    counted = held.select("part", "good", "toxic", F.inline(cases).alias("cell", "n"))
    return counted.groupBy("part", "cell").agg(
        F.sum("n").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def _selectors() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every step of every order, and for each figure what the steps take from each axis: ``[step, axis, pass or fail]``."""
    names = list(FILTERS)
    steps, taken = [], {figure: [] for figure in ("kept", "removed", "failing", "unique_fails")}
    for order in permutations(names):
        for k, name in enumerate(order):
            earlier = order[:k]
            steps.append(("".join(order), k + 1))
            taken["kept"].append([PASS if x in earlier or x == name else ALL for x in names])
            taken["removed"].append([FAIL if x == name else PASS if x in earlier else ALL for x in names])
            taken["failing"].append([FAIL if x == name else ALL for x in names])
            taken["unique_fails"].append([FAIL if x == name else PASS for x in names])
    return steps, {figure: np.array(rows) for figure, rows in taken.items()}


def audit_orders(cases: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step; ``cases`` as from ``count_cases``.

    kept and removed are the documents left after and taken by the step;
    redundant fail its filter but went before; unique_fails fail no other
    filter; good_lost and toxic_lost are the good and the toxic ones removed;
    shapley sums what the filter removes over all orders.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, taken = _selectors()
        orders, numbers = zip(*steps)
        own_filter = np.array([order[k - 1] for order, k in steps])
        for batch in batches:
            for start in range(0, len(batch), 64):
                parts = batch.slice(start, 64).to_pylist()
                table = np.zeros((len(parts), len(COUNTS), 1 << len(FILTERS)), np.int64)
                for i, part in enumerate(parts):
                    for case in part["cases"]:
                        table[i, :, case["cell"]] = [case[c] for c in COUNTS]
                # The last bit of a cell varies slowest, so axes run from the last filter to the first.
                table = table.reshape(len(parts), len(COUNTS), *[2] * len(FILTERS))

                def contracted(figure: str) -> np.ndarray:
                    a, b, c, d, e = taken[figure].transpose(1, 0, 2)
                    return np.einsum("pnedcba,sa,sb,sc,sd,se->nps", table, a, b, c, d, e, optimize="greedy")

                (kept, _, _), (removed, good_lost, toxic_lost) = contracted("kept"), contracted("removed")
                failing, unique_fails = contracted("failing")[0], contracted("unique_fails")[0]
                shapley = np.zeros_like(removed)
                for name in FILTERS:
                    shapley[:, own_filter == name] = removed[:, own_filter == name].sum(1, keepdims=True)
                figures = [kept, removed, failing - removed, unique_fails, good_lost, toxic_lost, shapley]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([part["part"] for part in parts], len(steps)).tolist(), pa.string()),
                        pa.array(orders * len(parts), pa.string()),
                        pa.array(numbers * len(parts), pa.int32()),
                        *(pa.array(figure.ravel(), pa.int64()) for figure in figures),
                    ],
                    names=[field.split()[0] for field in AUDIT.split(", ")],
                )

    # At most one row per case, so 32 for a part.
    grouped = cases.groupBy("part").agg(F.collect_list(F.struct("cell", *COUNTS)).alias("cases"))
    return grouped.mapInArrow(audit, AUDIT)


def audited_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of the five filters for every source."""
    documents, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(count_cases(documents, labels))
