"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.words import bit_mask, word_index
from tillwatch.storage import materialize

_PAGE_KEYS = ("owner", "page")


def frequent_sets(
    df: DataFrame,
    max_size: int,
    min_baskets: int,
    min_support: Fraction,
    items_per_salt: int = 256,
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` ``items``, with support and lift.

    ``df`` has the non-null columns ``owner``, ``basket`` and ``item``, where ``basket`` numbers an
    owner's baskets, for instance by day. An itemset is frequent if it appears in at least
    ``min_baskets`` baskets and has a support of at least ``min_support``.

    Itemsets are built level by level on bitmaps, as in Eclat (Zaki, "Scalable Algorithms for
    Association Mining", 2000): two frequent itemsets that differ only in their last item form a
    candidate, whose bitmap is the AND of theirs. Infrequent items are pruned first, which bounds
    the items per basket by the mean basket size divided by ``min_support``. A page packs 64
    baskets of one owner, so an account with a huge basket every day is processed once per page
    instead of once per basket. MLlib's FP-growth has no size limit and would enumerate every
    subset of the items that such baskets share.
    """
    by_page = df.groupBy("owner", word_index("basket").alias("page"), "item")
    bitmaps = materialize(by_page.agg(F.bit_or(bit_mask("basket")).alias("bits")))
    pages = materialize(
        bitmaps.groupBy(*_PAGE_KEYS).agg(
            F.bit_or("bits").alias("bits"),
            F.ceil(F.count("*") / items_per_salt).cast("int").alias("lanes"),
        )
    )
    total_baskets = pages.agg(_basket_count()).first()[0] or 0
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(total_baskets * min_support)
    )
    support = F.try_divide("baskets", F.lit(total_baskets))

    frequent_items = materialize(
        bitmaps.groupBy("item").agg(_basket_count()).filter(is_frequent)
    )
    large_pages = pages.filter(F.col("lanes") > 1).select(*_PAGE_KEYS, "lanes")
    itemsets = (
        bitmaps.join(frequent_items, "item")
        .join(large_pages, list(_PAGE_KEYS), "left")
        .select(
            *_PAGE_KEYS,
            F.coalesce("lanes", F.lit(1)).alias("lanes"),
            F.array("item").alias("items"),
            "bits",
            support.alias("last_share"),
            support.alias("chance"),
        )
    )
    levels = []
    for size in range(2, max_size):
        candidates = materialize(_extend_itemsets(itemsets, size))
        levels.append(materialize(_count_itemsets(candidates).filter(is_frequent)))
        itemsets = candidates.join(levels[-1], "items", "left_semi")
    levels.append(
        _count_itemsets(_extend_itemsets(itemsets, max_size)).filter(is_frequent)
    )

    return reduce(DataFrame.unionByName, levels).select(
        "items",
        "baskets",
        support.alias("support"),
        (support / F.col("chance")).alias("lift"),
    )


def _basket_count() -> Column:
    return F.sum(F.bit_count("bits")).alias("baskets")


def _count_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("items").agg(
        _basket_count(), F.max("chance").alias("chance")
    )


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates by joining itemsets that share a basket and all but their last item.

    ``chance`` is the expected support if the items were independent. The join is salted for large
    pages to spread their itemsets across several tasks.
    """
    with_prefix = itemsets.withColumns(
        {"prefix": F.slice("items", 1, size - 2), "last": F.element_at("items", -1)}
    )
    salted = with_prefix.drop("last_share").withColumn(
        "lane", F.pmod(F.hash("last"), "lanes")
    )
    extensions = with_prefix.select(
        *_PAGE_KEYS,
        "prefix",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        F.col("last").alias("added"),
        F.col("bits").alias("added_bits"),
        "last_share",
    )
    shared_bits = F.col("bits").bitwiseAND(F.col("added_bits"))
    return (
        salted.join(extensions, [*_PAGE_KEYS, "prefix", "lane"])
        .filter((F.col("last") < F.col("added")) & (shared_bits != 0))
        .select(
            *_PAGE_KEYS,
            "lanes",
            F.array_append("items", F.col("added")).alias("items"),
            shared_bits.alias("bits"),
            "last_share",
            (F.col("chance") * F.col("last_share")).alias("chance"),
        )
    )
