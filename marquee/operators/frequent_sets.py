"""The sets of items that most baskets hold.

A set never occurs in more baskets than a smaller set within it. So once ten
sets of the largest size are known that occur n times, no item or set that
occurs less often can be part of a better one. Such sets are first looked for
among the most frequent items of each basket, growing only the best sets of each
size. This may count a set too low but never too high, so it gives a bound with
which few items are left of the whole table.

Sets grow by one item per round, and only where the set was frequent enough.
The frequent sets are few as a rule. They are then sent to every task, which
grows the sets of each basket anew and counts them at once, so only counts are
written. Where they are many, each basket is stored along with every frequent
set in it, cut to the items that may follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

# To find the first bound: items that are looked at in each basket, and sets of each size that are grown.
_FIRST_ITEMS = 16
_GROWN = 100
# Frequent sets of one size that are sent to every task.
SENT_SETS = 300_000


def _baskets(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """(found, rest): an empty set and those of ``items`` (item, n) that each basket of ``pairs`` holds, most frequent first."""
    held = split_join(pairs, items, "item").groupBy("basket").agg(F.sort_array(F.collect_list(F.struct(-F.col("n"), "item"))).alias("_held"))
    return materialise(held.select(F.array().cast("array<long>").alias("found"), F.col("_held.item").alias("rest")))


def _grown(baskets: DataFrame, largest: int, least: int, sent: int, most: int | None = None) -> list[DataFrame]:
    """(found, n): for each size up to ``largest``, the sets that at least ``least`` baskets hold.

    With ``most``, only so many of each size are kept and grown, those in most
    baskets. Up to ``sent`` sets of one size are sent to every task.
    """
    sizes = []
    for size in range(1, largest + 1):
        longer = baskets.select("found", "rest", F.posexplode("rest").alias("_at", "_item")).select(
            F.array_append("found", F.col("_item")).alias("found"), F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest")
        )
        counts = longer.groupBy("found").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        sizes.append(materialise(counts.orderBy(F.desc("n"), "found").limit(most) if most else counts))
        if size < largest:
            frequent, longer = sizes[-1].select("found"), longer.where(F.size("rest") > 0)
            if frequent.count() <= sent:
                baskets = longer.join(F.broadcast(frequent), "found", "left_semi")
            else:
                baskets = materialise(split_join(longer, frequent, "found", "left_semi"))
    return sizes


def least_count(pairs: DataFrame, items: DataFrame, k: int, largest: int) -> int:
    """A number of baskets that at least ``k`` sets of ``largest`` items reach; 1 if too few sets are found."""
    baskets = _baskets(pairs, items).withColumn("rest", F.slice("rest", 1, _FIRST_ITEMS))
    sets = _grown(baskets, largest, 1, SENT_SETS, max(k, _GROWN))[-1]
    known = sets.orderBy(F.desc("n")).limit(k).agg(F.count(F.lit(1)), F.min("n")).first()
    return known[1] if known[0] == k and k else 1


def top_sets(pairs: DataFrame, k: int, largest: int, sent: int = SENT_SETS) -> DataFrame:
    """(size, position, items, n): for each size from 2 to ``largest``, the ``k`` sets of items that most baskets hold.

    ``pairs`` has a basket and an item in its first two columns; repeats count
    once and pairs with a null not at all. Ties go to the set with the least
    items, compared from the smallest on. Sizes without sets have no rows.
    """
    basket, item = (F.col(f"`{c}`") for c in pairs.columns[:2])
    pairs = pairs.where(basket.isNotNull() & item.isNotNull()).select(basket.alias("basket"), item.cast("long").alias("item"))
    pairs = materialise(pairs.distinct())
    items = materialise(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    least = least_count(pairs, items, k, largest)
    sizes = _grown(_baskets(pairs, items.where(F.col("n") >= least)), largest, least, sent)
    sizes = [sets.withColumn("found", F.sort_array("found")) for sets in sizes]
    best = Window.partitionBy("size").orderBy(F.desc("n"), "found")
    every = sizes[1].withColumn("size", F.lit(2))
    for size, sets in enumerate(sizes[2:], 3):
        every = every.unionByName(sets.withColumn("size", F.lit(size)))
    ranked = every.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("size", "position", F.col("found").alias("items"), "n")
