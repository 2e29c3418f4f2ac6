"""Groups of linked items, from signatures that every linked pair shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgrid.operators.common import stored
from jobgrid.operators.graph import connected_components

#: Pairs under a signature of more items than this are compared where they are formed.
_FEW = 32
#: They are formed from blocks of about so many items, which several tasks share.
_BLOCK = 512


def linked_groups(
    members: DataFrame,
    links: Callable[[DataFrame], DataFrame],
    may_link: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    outlined: Callable[[DataFrame], DataFrame] = lambda rest: rest,
    in_place: tuple[DataFrame, Callable[[Callable[[str], Column], Callable[[str], Column]], Column]] | None = None,
) -> DataFrame:
    """``(id, component)``: the smallest ID that each item reaches by links.

    ``members`` has rows ``(signature, id, n)``, for signatures of two items
    or more; two items that link share a signature.  ``links`` keeps the
    pairs ``(src, dst)`` that link.  ``may_link`` tells from the columns of two
    members, at no risk of missing a link, whether to compare them at all;
    ``outlined`` may add columns for it.

    Each item is first compared with the one it shares most signatures with,
    among those that come first under a signature; then with all of these
    that are in another group; then pair by pair with whatever shares a
    signature and is still in another group.  So a large group is linked by
    few comparisons, and no link between two groups is missed.

    Under a signature of very many items, pairs that ``may_link`` lets through
    can outnumber the items by far.  ``in_place`` holds further columns by
    ``id`` and the condition for a link on them; there it is applied while
    pairs are formed, so that only pairs that link are written.
    """
    items = members.select("id").distinct()
    pivot = F.min("id").over(Window.partitionBy("signature"))
    near = members.withColumn("pivot", pivot).where(F.col("pivot") != F.col("id"))
    stars = stored(near.groupBy(F.col("pivot").alias("src"), F.col("id").alias("dst")).agg(F.count("*").alias("agreed")))
    best = stars.groupBy("dst").agg(F.max_by("src", F.struct("agreed", -F.col("src"))).alias("src"))
    found = stored(links(best.select("src", "dst")))
    groups = connected_components(items, found)

    found = found.unionByName(stored(links(_apart(members, groups))))
    groups = connected_components(items, found)

    grouped = members.join(groups, "id")
    split = grouped.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("items")
    )
    rest = stored(outlined(grouped.join(split.where("low < high").select("signature", "items"), "signature")))
    few, many = rest.where(F.col("items") <= _FEW), rest.where(F.col("items") > _FEW)
    linked = may_link
    if in_place:
        details, link = in_place
        many = many.join(details, "id")
        linked = lambda a, b: may_link(a, b) & link(a, b)
    # Every item of one side meets each block of the other.
    last_block = F.floor((F.col("items") - 1) / _BLOCK)
    every = many.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    blocks = many.withColumn("block", F.pmod(F.xxhash64("id"), last_block + 1))
    pairs = _pairs(few, few, ["signature"], may_link).unionByName(_pairs(every, blocks, ["signature", "block"], linked))
    last = stored(links(pairs.distinct()))
    return connected_components(items, found.unionByName(last)) if last.limit(1).count() else groups


def _pairs(
    one: DataFrame, other: DataFrame, keys: list[str], meet: Callable[[Callable[[str], Column], Callable[[str], Column]], Column]
) -> DataFrame:
    """``(src, dst)``: items of different groups that agree on ``keys`` and ``meet``."""
    a, b = (rows.select(*keys, *(F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in keys)) for side, rows in (("a", one), ("b", other)))
    possible = meet(lambda c: F.col(f"a_{c}"), lambda c: F.col(f"b_{c}"))
    return a.join(b, keys).where((F.col("a_component") < F.col("b_component")) & possible).select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(src, dst)``: the first item of a signature with each of its items that is in another group."""
    first = F.min(F.struct("id", "component")).over(Window.partitionBy("signature"))
    placed = members.select("signature", "id").join(groups, "id").withColumn("first", first)
    return placed.where("first.component != component").select(F.col("first.id").alias("src"), F.col("id").alias("dst")).distinct()


def shared_signatures(signed: DataFrame, item: str) -> DataFrame:
    """The rows ``(signature, item, ...)`` whose signature belongs to two items or more."""
    same = Window.partitionBy("signature")
    spread = signed.withColumns({"_first": F.min(item).over(same), "_last": F.max(item).over(same)})
    return spread.where("_first != _last").drop("_first", "_last")
