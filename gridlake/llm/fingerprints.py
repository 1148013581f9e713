"""Content-defined chunk fingerprints of documents.

A gear hash of the last sixteen bytes decides where a text is split, with a stricter rule below
the normal chunk size and a looser one above it. An edit therefore changes only the chunks it
touches, and two texts share the digests of what they have in common, wherever it stands.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST, NORMAL, LARGEST = 16, 48, 192
# A cut needs a hash below these: one place in 64 up to the normal size, one in 16 beyond.
STRICT, LOOSE = 1 << 26, 1 << 28
# 32 random bits for every byte value, the same in every run.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)
TOKEN = 10


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The hash after each byte: the sum of the last sixteen bytes' gears, shifted by age."""
    h = GEAR[data]
    for age in (1, 2, 4, 8):
        h[age:] += h[:-age] << np.uint32(age)
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    h = gear_hash(np.frombuffer(data, np.uint8))
    places = np.flatnonzero(h < LOOSE)
    ends, start = [], 0
    for end, strict in zip((places + 1).tolist(), (h[places] < STRICT).tolist()):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= (SMALLEST if strict else NORMAL):
            ends.append(end)
            start = end
    while len(data) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


# A version of one row is often the text of the next.
@lru_cache(maxsize=64)
def fingerprint(text: str | None) -> str:
    """The sorted set of the text's chunks, each as eight hex digits of digest and two of length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    chunks, start = set(), 0
    for end in chunk_ends(data):
        chunks.add(f"{xxhash.xxh32_intdigest(data[start:end]):08x}{end - start:02x}")
        start = end
    return "".join(sorted(chunks))


def containment(part: str, whole: str) -> float:
    """How much of the first fingerprint's text, by length, the second holds too.

    Two empty fingerprints contain each other; an empty and a filled one share nothing.
    """
    a, b = ({f[i:i + TOKEN] for i in range(0, len(f), TOKEN)} for f in (part, whole))
    if not a or not b:
        return float(a == b)
    weigh = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    return weigh(a & b) / weigh(a)


def compared(texts: list[str | None]) -> tuple[list[str], list[float]]:
    prints = [fingerprint(text or "") for text in texts]
    return prints, [containment(prints[0], p) for p in prints[1:]]


def compare_versions(first: Column, *others: Column) -> Column:
    """Fingerprints of a text and of other versions of it, and how much of it each one holds.

    A struct of ``fingerprints`` (the first text's, then the others') and ``near`` (0 to 1, for
    each other version). A null text counts as the empty one, whose fingerprint is empty.

    Arrow would send ten thousand rows of whole texts at once; rows are sent by the hundred
    instead, so a task's memory hardly depends on how long its texts are.
    """
    compare = F.udf(compared, "fingerprints array<string>, near array<double>", useArrow=False)
    return compare(F.array(first, *others))
