"""Align two tokenizers over a corpus, and count which of their tokens stand for the same text.

Tokens of the two are linked where their bytes overlap. A first pass over the documents gathers
the distinct links of each task with the number of documents that hold them. A minimal perfect hash
gives every distinct link a place in a dense vector; tasks add their counts to such vectors, which
are summed as a tree. The links themselves are kept beside the counts, so that a link that was never
counted is recognised. A second pass aligns the documents again and looks the counts up.

No token of either tokenizer reaches across a single space between words. Texts are therefore
aligned word by word, and each word only once for as long as a task remembers it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import settle, texts
from gridlake.llm.packing import TextEncoder

# A space between two words.
BREAK = re.compile(r" (?<=\S )(?=\S)")
# Words that a task remembers, and the longest of them; links that it counts before it hands them on.
REMEMBERED, LONGEST, COUNTED = 1 << 18, 64, 1 << 20
# Distinct links in one vector, about, and vectors that are filled side by side and then summed.
SHARD, LANES, FAN = 1 << 20, 16, 4
# Documents whose new words are aligned together.
TOGETHER = 256
# What may follow an id in the spelling of groups; a word's last id is followed by a line break first.
MARKS = ",|;\n"


@dataclass(frozen=True)
class Tokenizers:
    """The definitions of a byte-level tokenizer (JSON) and of a sentence-piece model (its file's bytes)."""

    first: str
    second: bytes


@dataclass
class Linked:
    """Words that both tokenizers spell, with the figures of each and the links of all, in order."""

    words: list[str]
    figures: np.ndarray  # per word: tokens of either kind, shared ends, links
    links: np.ndarray
    groups: list[str]


class Aligner:
    """Splits words with both tokenizers and links the tokens that overlap."""

    def __init__(self, tokenizers: Tokenizers):
        self.first = TextEncoder(tokenizers.first).coder
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.second)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                       for i in range(self.second.get_piece_size()) for piece in [self.second.id_to_piece(i)]]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in (
            map(self.first.decode_single_token_bytes, range(self.first.n_vocab)), self.pieces)]
        # Every id as text with each of the marks that may follow it.
        self.names = np.array([f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in MARKS], object)

    def spelled(self, words: list[str]) -> tuple[list[str], list[list[int]]]:
        """The words whose pieces spell them and the space before them, with their pieces."""
        ids = self.second.encode(words, num_threads=1)
        spell = lambda some: b"".join(map(self.pieces.__getitem__, some))
        if spell(chain.from_iterable(ids)) == "".join([f" {word}" for word in words]).encode():
            return words, ids
        good = [(word, some) for word, some in zip(words, ids) if spell(some) == f" {word}".encode()]
        return [word for word, _ in good], [some for _, some in good]

    def link(self, words: Iterable[str], spell: bool = False) -> Linked:
        """Align words, all at once: their tokens lie one after another on a line of bytes.

        ``groups`` stays empty unless ``spell`` is set.
        """
        # Only words at a text's ends may begin or end with white space; others are encoded together.
        words = list(words)
        edges = {word for word in words if word[0].isspace() or word[-1].isspace()}
        words, second = self.spelled([word for word in words if word not in edges] + list(edges))
        if not words:
            return Linked([], np.zeros((0, 4), np.int64), np.zeros(0, np.int64), [])
        plain = len(words) - sum(map(edges.__contains__, words[-len(edges):])) if edges else len(words)
        lines = [" " + " ".join(words[:plain])] * (plain > 0) + [f" {word}" for word in words[plain:]]
        a = np.fromiter(chain.from_iterable(map(self.first.encode_ordinary, lines)), np.int64)
        b = np.fromiter(chain.from_iterable(second), np.int64)
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        ends, shared = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        figures = np.stack([np.diff(np.searchsorted(e, stops, "right"), prepend=0) for e in (end_a, end_b, shared, ends)], axis=1)

        if not spell:
            return Linked(words, figures, links, [])
        # Tokens in the order in which they are written: group by group, the first tokenizer's before the second's.
        before_a, before_b = (np.append(0, np.searchsorted(e, shared, "right")) for e in (end_a, end_b))
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        last = np.where(np.isin(shared, stops), MARKS.index("\n"), MARKS.index(";"))
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_b[group_a]] = a * len(MARKS) + np.where(shared[group_a] == end_a, MARKS.index("|"), 0)
        names[np.arange(len(b)) + before_a[group_b + 1]] = b * len(MARKS) + np.where(shared[group_b] == end_b, last[group_b], 0)
        return Linked(words, figures, links, "".join(self.names[names].tolist()).split("\n")[:-1])


def words_of(text: str | None) -> list[str]:
    """The text cut at every space between two words."""
    return BREAK.split(text) if text else []


def remember(known: dict, texts: list[list[str]], describe) -> None:
    """Adds to ``known`` what ``describe`` yields for the words that are new; words that it leaves out become None."""
    if len(known) >= REMEMBERED:
        known.clear()
    new = set(chain.from_iterable(texts)) - known.keys()
    known.update(dict.fromkeys(new))
    known.update(describe(new))


def forget_long(known: dict, texts: list[list[str]]) -> None:
    for word in {w for words in texts for w in words if len(w) > LONGEST}:
        del known[word]


def scramble(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit numbers that differ with the seed."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of the keys that it was built for a number of its own, from 0 without gaps.

    Each level is a row of bits, twice as many as keys are left. A key alone on its bit stays there;
    the others go on to the next level. A key's number is that of the set bits before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.levels, self.starts = [np.unpackbits(np.frombuffer(bits, np.uint8)) for bits in levels], []
        total = 0
        for bits in self.levels:
            self.starts.append(total + np.cumsum(bits, dtype=np.int64) - bits)
            total += int(bits.sum())

    @staticmethod
    def build(keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            slots = (scramble(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[slots]]
        return levels

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1, or another key's number, for one that it was not built for."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, starts) in enumerate(zip(self.levels, self.starts)):
            slots = (scramble(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[slots] == 1
            out[left[here]] = starts[slots[here]]
            left = left[~here]
        return out


def shard_of(links: np.ndarray, shards: int) -> np.ndarray:
    """All links of a first token lie in one shard."""
    return (links >> 32) % shards


@dataclass
class LinkCounts:
    """In how many documents each link stands: one part per shard, as task-side values.

    A part has the hash's levels, the links in the order of their numbers, their counts, and whether
    a count is the highest of its first token.
    """

    parts: list[Broadcast]

    def __call__(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links' counts (0 for one never seen), and which of them are their first token's highest."""
        counts, best, shard = np.zeros(len(links), np.int64), np.zeros(len(links), bool), shard_of(links, len(self.parts))
        for number, part in enumerate(self.parts):
            mine = np.flatnonzero(shard == number)
            levels, keys, known, highest = part.value
            if len(keys) and len(mine):
                places = PerfectHash(levels)(links[mine])
                there = (places >= 0) & (keys[places] == links[mine])
                counts[mine[there]], best[mine[there]] = known[places[there]], highest[places[there]]
            if len(self.parts) > 1:
                vars(part).pop("_value", None)  # one part in memory at a time; it is read again from the task's disk
        return counts, best


def tally(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """``link``, and in how many of the documents that a ``task`` saw together it stands."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, known, counts = Aligner(tokenizers.value), {}, Counter()
        task = TaskContext.get().partitionId()

        def distinct(words: Iterable[str]) -> Iterator[tuple[str, frozenset]]:
            linked = aligner.link(words)
            links, stops = linked.links.tolist(), np.cumsum(linked.figures[:, 3]).tolist()
            return ((word, frozenset(links[start:stop])) for word, start, stop in zip(linked.words, [0, *stops], stops))

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"task": task, "link": np.fromiter(counts.keys(), np.int64, len(counts)),
                                 "documents": np.fromiter(counts.values(), np.int64, len(counts))})

        for some in batched((text for batch in batches for text in batch["text"]), TOGETHER):
            split = [words_of(text) for text in some]
            remember(known, split, distinct)
            for words in split:
                found = [known[word] for word in set(words)]
                if None not in found:
                    counts.update(set().union(*found))
            forget_long(known, split)
            if len(counts) >= COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInPandas(count, "task int, link long, documents long")


def count_links(docs: DataFrame, tokenizers: Broadcast) -> LinkCounts:
    """Count every link of the two tokenizers over all documents.

    Vectors hold about ``SHARD`` links each, however many there are, and only one is on its way
    through the driver at a time.
    """
    spark = docs.sparkSession
    tallies = settle(tally(docs, tokenizers), "link-tallies")
    distinct = settle(tallies.select("link").distinct(), "links")
    shards = max(1, -(-distinct.count() // SHARD))
    shard = (F.shiftright("link", 32) % shards).cast("int").alias("shard")

    def index(group: pd.DataFrame) -> pd.DataFrame:
        links = group["link"].to_numpy()
        levels = PerfectHash.build(links)
        ordered = np.empty_like(links)
        ordered[PerfectHash(levels)(links)] = links
        return pd.DataFrame([(group["shard"].iloc[0], levels, ordered.tobytes())], columns=["shard", "levels", "links"])

    indexed = settle(distinct.select(shard, "link").groupBy("shard").applyInPandas(
        index, "shard int, levels array<binary>, links binary"), "link-index")
    functions = {r["shard"]: spark.sparkContext.broadcast((r["levels"], len(r["links"]) // 8))
                 for r in indexed.select("shard", "levels", "links").toLocalIterator()}

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One vector for every run of rows with the same shard and lane."""
        now, vector, places = None, None, None
        for batch in batches:
            for key, rows in batch.groupby(["shard", "lane"], sort=True):
                if key != now:
                    if now:
                        yield pd.DataFrame([(*now, vector.tobytes())], columns=["shard", "lane", "counts"])
                    levels, size = functions[key[0]].value
                    now, vector, places = key, np.zeros(size, np.int64), PerfectHash(levels)
                np.add.at(vector, places(rows["link"].to_numpy()), rows["documents"].to_numpy())
        if now:
            yield pd.DataFrame([(*now, vector.tobytes())], columns=["shard", "lane", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.int64) for v in group["counts"])
        return pd.DataFrame([(group["shard"].iloc[0], group["lane"].iloc[0] // FAN, total.tobytes())],
                            columns=["shard", "lane", "counts"])

    vector = "shard int, lane int, counts binary"
    sums = tallies.select(shard, (F.col("task") % LANES).alias("lane"), "link", "documents") \
        .repartition("shard", "lane").sortWithinPartitions("shard", "lane").mapInPandas(fill, vector)
    lanes = LANES
    while lanes > 1:
        sums = sums.groupBy("shard", F.floor(F.col("lane") / FAN).alias("to")).applyInPandas(add, vector)
        lanes = -(-lanes // FAN)
    parts = {}
    for r in settle(indexed.join(sums.select("shard", "counts"), "shard"), "link-counts").toLocalIterator():
        links, counts = np.frombuffer(r["links"], np.int64), np.frombuffer(r["counts"], np.int64)
        highest = np.zeros(int(links.max() >> 32) + 1, np.int64)
        np.maximum.at(highest, links >> 32, counts)
        parts[r["shard"]] = spark.sparkContext.broadcast((r["levels"], links, counts, counts == highest[links >> 32]))
    nothing = ([], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    return LinkCounts([parts.get(i) or spark.sparkContext.broadcast(nothing) for i in range(shards)])


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def align(docs: DataFrame, tokenizers: Broadcast, counted: LinkCounts) -> DataFrame:
    """One row per document: ``doc_id`` and how its tokens of both tokenizers fit together.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the stretches at whose end tokens of both end,
    ``n_links`` the overlapping pairs, ``n_best`` those whose count is the highest of their first
    token, and ``count_sum`` adds up all counts. ``groups`` spells the stretches: ``a1,a2|b1;a3|b2``.
    A text that is null, empty or not spelled by the tokens has zeros and an empty text. Repeated
    rows are aligned each.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, known = Aligner(tokenizers.value), {}

        def described(words: Iterable[str]) -> Iterator[tuple[str, tuple]]:
            """The columns' shares of each word."""
            linked = aligner.link(words, spell=True)
            counts, best = counted(linked.links)
            starts = np.cumsum(linked.figures[:, 3]) - linked.figures[:, 3]
            looked_up = [np.add.reduceat(x.astype(np.int64), starts) if len(starts) else starts for x in (best, counts)]
            return zip(linked.words, zip(*linked.figures.T.tolist(), *[x.tolist() for x in looked_up], linked.groups))

        for some in batched(((doc, text) for batch in batches for doc, text in zip(batch["place"], batch["text"])), TOGETHER):
            split, out = [words_of(text) for _, text in some], []
            remember(known, split, described)
            for words in split:
                found = [known[word] for word in words]
                if not found or None in found:
                    out.append((0, 0, 0, 0, 0, 0, ""))
                else:
                    *numbers, groups = zip(*found)
                    out.append((*map(sum, numbers), ";".join(groups)))
            forget_long(known, split)
            yield pd.DataFrame(out, columns=COLUMNS).assign(doc_id=[doc for doc, _ in some])

    placed = texts(docs).select(F.col("doc_id").cast("string").alias("place"), "text")
    numbers = ", ".join(f"{c} long" for c in COLUMNS[:-1])
    return placed.mapInPandas(rows, f"{numbers}, groups string, doc_id string") \
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *COLUMNS)
