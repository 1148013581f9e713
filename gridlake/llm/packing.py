"""Pack tokenized documents into training sequences of bounded length, in order.

The documents of a partition form one stream of tokens. Dynamic programming chooses where to
cut it into windows: at the end of a document or, at a small penalty, of a sentence, so that
padding plus penalties is smallest. Only a sentence longer than a window is cut within. The best predecessor of a cut lies in a sliding range of
earlier ones and is kept at the head of a monotone queue, so the cost is linear.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridlake.llm.corpus import texts

WINDOW = 2048
END_OF_DOCUMENT = 1
# Penalties in padded tokens: a cut between two sentences, and one within a sentence.
SENTENCE_CUT, WORD_CUT = 8.0, 24.0
# Within a sentence that fits no window, a cut is allowed after every so many tokens.
STRIDE = 48
# Windows that are planned together.
HORIZON = 64
# How byte-level vocabularies split a text before merging.
PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_values() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts, as a byte-level tokenizer's definition (JSON) assigns them.

    The definition's special tokens are recognised in texts, as its own library does.
    """

    def __init__(self, definition: str):
        parsed, values = json.loads(definition), byte_values()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in special}
        self.coder = tiktoken.Encoding("packing", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=special)
        self.ends_sentence = np.zeros(self.coder.n_vocab, bool)
        self.ends_sentence[[i for token, i in ranks.items() if token[-1:] in b".!?" or b"\n" in token]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.coder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Which of the ascending ``places`` to cut at, from the first to the last.

    No two neighbours may be more than ``window`` apart. The sum of the windows' padding and
    the cuts' penalties is the smallest possible.
    """
    at, cost = places.tolist(), penalties.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(float(at[0]), 0)])
    for j in range(1, len(at)):
        while at[j] - at[queue[0][1]] > window:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = value + window - at[j] + cost[j]
        key = best[j] + at[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


class Stream:
    """Documents that wait to be cut into windows."""

    def __init__(self, ends_sentence: np.ndarray, window: int, first_sequence: int):
        self.ends_sentence, self.window, self.sequence = ends_sentence, window, first_sequence
        self.waiting: list[tuple[object, np.ndarray, int]] = []  # document, all its ids, how many are placed
        self.tokens = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, ids, 0))
        self.tokens += len(ids)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the stream may be cut, and what each cut costs."""
        limit = min(STRIDE, self.window)
        places, costs, start = [np.zeros(1, np.int64)], [np.zeros(1)], 0
        for _, ids, placed in self.waiting:
            left = ids[placed:]
            ends = np.append(np.flatnonzero(self.ends_sentence[left[:-1]]) + 1, len(left))
            cost = np.full(len(ends), SENTENCE_CUT)
            cost[-1] = 0.0
            gaps = np.diff(ends, prepend=0)
            if gaps.max() > self.window:
                more = np.concatenate([np.arange(e - g + limit, e, limit) for e, g in zip(ends, gaps) if g > self.window])
                ends, cost = np.concatenate([ends, more]), np.concatenate([cost, np.full(len(more), WORD_CUT)])
                order = np.argsort(ends, kind="stable")
                ends, cost = ends[order], cost[order]
            places.append(ends + start)
            costs.append(cost)
            start += len(left)
        return np.concatenate(places), np.concatenate(costs)

    def windows(self, last: bool) -> Iterator[tuple]:
        """Pieces of the windows that are final: all if ``last``, else all but the two nearest the end."""
        if not self.waiting:
            return
        places, costs = self.places()
        cuts = places[choose_cuts(places, costs, self.window)].tolist()
        for start, end in list(zip(cuts, cuts[1:]))[:None if last else -2]:
            offset, size = 0, end - start
            while offset < size:
                doc_id, ids, placed = self.waiting[0]
                length = min(len(ids) - placed, size - offset)
                yield doc_id, placed, length, ids[placed:placed + length].tobytes(), len(ids), self.sequence, offset
                offset += length
                if placed + length == len(ids):
                    self.waiting.pop(0)
                else:
                    self.waiting[0] = (doc_id, ids, placed + length)
            self.tokens -= size
            self.sequence += 1


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``start`` counts the document's tokens before the piece, ``ids`` holds its ids (unsigned
    32-bit, little-endian), ``doc_tokens`` counts all of the document's with the closing one,
    ``offset`` is the piece's place in ``sequence_id``. Order is that of the table's partitions,
    each of which is packed by itself in bounded memory. A null or empty text is packed as its
    closing token alone; repeated rows are packed each. The tokenizer's definition, about a
    megabyte, is read once and sent along to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(definition.value)
        stream = Stream(encoder.ends_sentence, window, TaskContext.get().partitionId() << 40)
        names = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, text in zip(doc_ids, batch["text"]):
                stream.add(doc_id, np.append(encoder.encode(text), np.uint32(END_OF_DOCUMENT)))
                if stream.tokens >= HORIZON * window:
                    yield pd.DataFrame(stream.windows(last=False), columns=names).astype({"doc_id": "Int64"})
        yield pd.DataFrame(stream.windows(last=True), columns=names).astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(pack, PIECES)
