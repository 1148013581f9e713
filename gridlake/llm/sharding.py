"""Split a corpus into shards of near-equal bytes, copies of a text together.

Equal texts hash to the same unit, and a fixed number of units, in order, are the atoms of a
minimax contiguous partition: the smallest capacity is found by binary search, each guess
checked by greedy filling, and the units are cut there. Only the units' sizes reach the
driver; their number is a parameter and does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.corpus import settle, texts


def shard_documents(docs: DataFrame, shards: int = 8, units: int = 1 << 16, bins: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one. A null text counts as the empty one. Slots
    number a shard's rows from 0 without gaps; ``bins`` is how many tasks a shard's numbering
    is spread over. A text whose copies outweigh a fair share has a shard to itself as far as
    the order allows. An empty table gives an empty result.
    """
    sized = settle(texts(docs).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(units)).cast("int").alias("unit")), "shard-sizes")
    weights = sorted(tuple(r) for r in sized.groupBy("unit").agg(F.sum("size")).collect())
    cuts = minimax_cuts([w for _, w in weights], shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("unit") >= (weights[cut][0] if cut < len(weights) else units)).cast("int")
    placed = sized.withColumn("shard", shard).withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(bins)))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bin").count().select(
        "shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("rank", F.row_number().over(within) - 1) \
        .join(F.broadcast(offsets), ["shard", "bin"]) \
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("first_slot") + F.col("rank")).cast("long").alias("slot"))


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut the ordered ``sizes`` into ``shards`` runs so that the largest is smallest.

    Of all cuts that keep to the smallest capacity, each run takes the one next to an even
    share of what is left.
    """
    ends = [0, *accumulate(sizes)]

    def runs(start: int, capacity: int) -> int:
        used = 0
        while start < len(sizes):
            start = bisect_right(ends, ends[start] + capacity) - 1
            used += 1
        return used

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if runs(0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        fullest = bisect_right(ends, ends[start] + low) - 1
        share = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        even = bisect_right(ends, share) - 1
        if even < len(sizes) and ends[even + 1] - share < share - ends[even]:
            even += 1
        even = min(max(even, start), fullest)
        start = even if runs(even, low) <= left else fullest
        cuts.append(start)
    return cuts
