"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``r`` of 64 bits agree in at least two of ``r + 2``
blocks of bits. Every distinct fingerprint is therefore sent to one shard for each pair of
blocks, and each shard builds a BK-tree: children hang below a node by their integer Hamming
distance to it, and a search follows only edges within the radius of its own distance. A crowded
shard is split by the same rule: its other bits are cut into finer blocks, of which all but ``r``
must agree. No pair within the radius is missed, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.llm.corpus import settle, texts

BITS = 64
SEED = 42
# Shards with more fingerprints than this are split.
CROWD = 1 << 15
# Blocks that must agree, beside the shard's own two, in a split shard.
FINER = 5


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as an unsigned number; 0 without words.

    Words are separated by ASCII white space, A-Z are lower-cased. A bit is set when more than
    half of the shingles' hashes, repeats included, have it set. A text shorter than a shingle
    is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in rows), ">u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` (the text's XXH64) and ``code``, the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in text], np.uint64).view(np.int64))
    return texts(docs).select("doc_id", F.xxhash64("text").alias("text_key"), code("text").alias("code"))


class ShardTree:
    """A BK-tree that also keeps the groups its fingerprints form.

    ``whole`` names, for a node, the group that everything below it belongs to (-1: several).
    A search skips a part of the tree that lies wholly in the group it has already joined, so
    a shard full of near copies costs little more than one of strangers.
    """

    def __init__(self, radius: int):
        self.radius, self.codes, self.below, self.group, self.whole = radius, [], [], [], []

    def find(self, node: int) -> int:
        group = self.group
        while group[node] != node:
            group[node] = group[group[node]]
            node = group[node]
        return node

    def add(self, code: int) -> None:
        new, radius, codes, below, whole = len(self.codes), self.radius, self.codes, self.below, self.whole
        codes.append(code)
        below.append({})
        self.group.append(new)
        whole.append(new)
        if not new:
            return
        mine, todo = new, [0]
        while todo:
            node = todo.pop()
            if whole[node] >= 0 and self.find(whole[node]) == mine:
                continue
            distance = (codes[node] ^ code).bit_count()
            if distance <= radius:
                other = self.find(node)
                if other != mine:
                    mine, other = min(mine, other), max(mine, other)
                    self.group[other] = mine
            parts = [whole[child] for child in below[node].values()]
            if whole[node] < 0 and all(p >= 0 and self.find(p) == self.find(node) for p in parts):
                whole[node] = self.find(node)
            todo.extend(child for edge, child in below[node].items() if abs(edge - distance) <= radius)
        node = 0
        while True:
            if whole[node] >= 0 and self.find(whole[node]) != mine:
                whole[node] = -1
            distance = (codes[node] ^ code).bit_count()
            if distance not in below[node]:
                below[node][distance] = new
                return
            node = below[node][distance]

    def links(self) -> Iterator[tuple[int, int]]:
        """Each grouped fingerprint with its group's first one."""
        for node, code in enumerate(self.codes):
            if (first := self.find(node)) != node:
                yield code, self.codes[first]


def block_masks(bits: list[int], blocks: int, equal: int) -> list[int]:
    """Masks of every choice of ``equal`` blocks, where ``bits`` are cut into ``blocks`` of like size."""
    parts = [sum(1 << int(bit) for bit in part) for part in np.array_split(np.array(bits, int), blocks)]
    return [sum(chosen) for chosen in combinations(parts, equal)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def shards(codes: DataFrame, radius: int, crowd: int) -> DataFrame:
    """``mask``, ``part`` and ``code``: the shards of each fingerprint, named by the bits they share.

    A split shard multiplies its fingerprints by a fixed number (56 for a radius of 3) and leaves
    at most ``radius`` of the finer blocks free, so that its parts hold no more than 2^15
    fingerprints for that radius, however many near copies the corpus has.
    """
    coarse = block_masks(list(range(BITS)), radius + 2, 2)
    finer = [[signed(mask | more) for more in block_masks(
        [bit for bit in range(BITS) if not mask >> bit & 1], radius + FINER, FINER)] for mask in coarse]
    dealt = codes.select("code", F.posexplode(F.lit([signed(m) for m in coarse])).alias("pair", "mask")) \
        .withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
    crowded = dealt.groupBy("pair", "part").count().where(F.col("count") > crowd).select("pair", "part", F.lit(True).alias("split"))
    masks = F.when(F.col("split"), F.element_at(F.lit(finer), F.col("pair") + 1)).otherwise(F.array("mask"))
    return dealt.join(crowded, ["pair", "part"], "left").select("code", F.explode(masks).alias("mask")) \
        .select("mask", F.col("code").bitwiseAND(F.col("mask")).alias("part"), "code")


def near_links(codes: DataFrame, radius: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all pairs within ``radius`` bits.

    Shards of more than ``crowd`` fingerprints are split; this changes where pairs are found, not which.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            last = len(rows) - int(((rows["mask"] == rows["mask"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])).sum())
            kept = rows.iloc[last:]
            yield linked(rows.iloc[:last])
        if kept is not None:
            yield linked(kept)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        """``rows`` holds whole shards, each in one run."""
        mask, part, code = (rows[c].to_numpy() for c in ("mask", "part", "code"))
        code = code.astype(np.int64).view(np.uint64)
        change = np.flatnonzero((mask[1:] != mask[:-1]) | (part[1:] != part[:-1])) + 1
        bounds = np.concatenate([[0], change, [len(rows)]])
        found = []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            tree = ShardTree(radius)
            for c in code[bounds[i]:bounds[i + 1]].tolist():
                tree.add(c)
            found.extend(tree.links())
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return shards(codes, radius, crowd).repartition("mask", "part").sortWithinPartitions("mask", "part", "code") \
        .mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints link when they differ in at most ``radius`` bits; the component is named by
    the smallest ``doc_id`` that can be reached. Null and empty texts have fingerprint 0, which
    links like any other. Repeated rows stay; a null ``doc_id`` never names a component unless
    it holds no other.
    """
    return grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    coded = settle(fingerprints(docs, shingle), "simhash")
    first = settle(coded.groupBy("code").agg(F.min("doc_id").alias("doc_id")), "simhash-codes")
    roots = connected_components(near_links(first.select("code"), radius))
    named = first.join(roots, F.col("code") == F.col("node"), "left") \
        .select("code", "doc_id", F.coalesce("root", "code").alias("root"))
    names = settle(named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
                   .select("code", "root", "component_id"), "simhash-components")
    return coded.join(names, "code")


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row of every near-duplicate group, with all its columns.

    The smallest ``doc_id`` stays, the smallest text hash among equals; a null ``doc_id`` only
    where there is no other. Of rows that repeat each other one stays.
    """
    kept = grouped(docs, shingle, radius).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")) \
        .select(F.struct("first.doc_id", "first.text_key").alias("_kept"))
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    # The rows travel as one column, so that their names cannot clash with these.
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, F.col("key") == F.col("_kept")) \
        .dropDuplicates(["key"]).select("row.*")
