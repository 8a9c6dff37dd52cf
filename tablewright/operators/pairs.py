"""Items that often occur together, such as products on the same invoice.

A pair can't be more frequent than the rarer of its items, so rare items are dropped before any
pair is made. What is left of a group may still be large: its items are dealt into blocks, and
each pair of blocks is a join key of its own, so that many tasks share the group's pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.storage import stored

#: Items in a block, about.
BLOCK = 256


def frequent_pairs(items: DataFrame, percent: float, block: int = BLOCK) -> DataFrame:
    """Pairs of items that at least ``percent`` of the groups of ``items(group, item)`` share.

    Returns ``first, second`` (the lower item first), ``groups`` (those that hold both) and
    ``lift`` (how much more often than by chance). An item counts once in a group however often it
    is repeated; rows with a NULL in either column are left out, and their groups don't count if
    nothing else is in them.
    """
    baskets = stored(items.select("group", "item").where("group IS NOT NULL AND item IS NOT NULL").distinct())
    n = baskets.select("group").distinct().count()
    enough = F.col("n") * 100 >= percent * n
    counts = stored(baskets.groupBy("item").agg(F.count("*").alias("n")).where(enough))
    # A group has at most one row for each frequent item, so a window over it stays small.
    blocks = F.ceil(F.count("*").over(Window.partitionBy("group")) / block)
    frequent = baskets.join(counts, "item").select("group", "item", F.col("n").alias("own"), blocks.alias("blocks"))
    frequent = frequent.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    dealt = frequent.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "item", "own")
    a, b = (dealt.withColumnsRenamed({"item": name, "own": f"{name}_n", "block": f"{name}_block"}) for name in ("first", "second"))
    # Two items of one block meet wherever the block goes, but count only where it meets itself.
    once = (F.col("first_block") != F.col("second_block")) | (F.col("low") == F.col("high"))
    pairs = a.join(b, ["group", "low", "high"]).where((F.col("first") < F.col("second")) & once)
    pairs = pairs.groupBy("first", "second", "first_n", "second_n").agg(F.count("*").alias("n")).where(enough)
    lift = F.col("n").cast("double") * n / (F.col("first_n").cast("double") * F.col("second_n"))
    return pairs.select("first", "second", F.col("n").alias("groups"), lift.alias("lift"))
