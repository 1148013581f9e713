"""Find benchmark items in documents, small edits included.

An item may differ in a fixed share of its characters. It is split into one piece more than
that, so a passage within the budget holds at least one piece unchanged. All pieces are sought
at once with an Aho-Corasick automaton, and every place that a hit proposes is verified with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import texts

ERROR_SHARE = 0.08
# Items whose pieces are searched for in one pass over the documents.
BLOCK = 20_000


def normal(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str, budget: int) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    The distance falls by at most one a character; the search ends once it can no longer come
    within ``budget``.
    """
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(horizontal | up) & full, up & horizontal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(vertical | plus) & full, plus & vertical
        if score < best[0]:
            best = (score, end)
        if score - budget > len(text) - end:
            break
    return best


class ItemIndex:
    """The pieces of benchmark items, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        import ahocorasick
        self.items = [(item_id, normal(text)) for item_id, text in items]
        self.budgets = [int(len(text) * share) for _, text in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            parts = self.budgets[n] + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, float]]:
        """Items in ``text``: identifier, distance, end in the normalised text, share of the budget's text."""
        if not len(self.automaton):
            return
        text = normal(text)
        proposed: dict[int, set[int]] = {}
        for end, (size, owners) in self.automaton.iter(text):
            for n, at in owners:
                proposed.setdefault(n, set()).add(end + 1 - size - at)
        for n, starts in proposed.items():
            item_id, item = self.items[n]
            budget, best = self.budgets[n], None
            for first, last in spans(sorted(starts), 2 * budget):
                from_ = max(0, first - budget)
                distance, end = best_match(item, text[from_:last + len(item) + budget], budget)
                if distance <= budget and (best is None or distance < best[0]):
                    best = (distance, from_ + end)
            if best:
                yield item_id, best[0], best[1], 1 - best[0] / len(item)


def spans(starts: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """Runs of ascending numbers whose neighbours are at most ``gap`` apart."""
    first = last = starts[0]
    for start in starts[1:]:
        if start - last > gap:
            yield first, last
            first = start
        last = start
    yield first, last


def searches(benchmark: DataFrame, share: float) -> Iterator:
    """A function from a text column to its matches, for each block of benchmark items."""
    items = benchmark.where("trim(text) != ''").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    for block in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in numbered.where(F.col("block") == block).collect()]
        yield F.pandas_udf(searcher(benchmark.sparkSession.sparkContext.broadcast(rows), share),
                           "array<struct<item_id:long,distance:int,match_end:int,similarity:double>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``distance`` is the smallest edit distance, ``match_end`` where that passage ends in the
    lower-cased text with single spaces, ``similarity`` one minus distance over item length.
    Null and blank texts and items match nothing; repeated items count once. The benchmark is
    searched for in blocks of about ``BLOCK`` items, one pass over the documents each.
    """
    parts = [texts(docs).select("doc_id", F.inline(search("text"))) for search in searches(benchmark, share)]
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for search in searches(benchmark, share):
        docs = docs.where(F.size(search(F.coalesce("text", F.lit("")))) == 0)
    return docs


def searcher(items: Broadcast, share: float):
    """Finds the broadcast items in batches of texts; a task builds their index once."""
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items.value, share)
        for batch in batches:
            yield pd.Series([list(index.matches(text)) for text in batch], dtype=object)
    return search
