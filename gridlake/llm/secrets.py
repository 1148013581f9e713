"""Find secrets in texts: by format, and by how hard the values in credential contexts are to guess.

Assignments to credential names, access key ids and long hexadecimal strings are found by their
formats. Other values that are assigned to a credential name, follow ``Bearer`` or stand as the
password in an address are judged by their guess cost. Dynamic programming splits a value into
words, dates, repeats, walks over the keyboard and spans that must be tried character by character,
so that a guesser who knows these habits needs the fewest guesses. A value that takes too many is a
secret; a placeholder such as ``changeme`` is not. Words are ranked by how often the corpus uses them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from string import ascii_lowercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import settle

KINDS = ("assign", "access", "hex", "guess")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Credential names as they are written in settings and letters, what joins them to a value, and values.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "bearer", "://")
CONTEXT = re.compile(r"""
    (?: (?: pass(?:word|wd|phrase|code|key)? | pwd | secret | token | credentials? | (?:api|access|private|signing|master)[ _-]?key )
        \d{0,3} ["'`]? [^\S\n]{0,8} (?: [:=]>? | := | -> ) [^\S\n]{0,8} | \b bearer [^\S\n]{1,8} )
    (?: "(?P<double>[^"\n]+)" | '(?P<single>[^'\n]+)' | (?P<bare>[^\s"'`<>,;]+) )
    | :// [^\s:/@"'<>]{1,64} : (?P<address>[^\s/@"'<>]+) @""", re.X | re.I)
AROUND = ".!?)]}"

# Guess costs are in bits: the logarithm of the guesses needed. A value of SECRET bits or more is a secret.
SECRET = 30.0
# Naming the kind of a span: one of five.
KIND = log2(5)
# Letters in a word, and how many of the corpus's most frequent words a guesser tries.
SHORTEST, LONGEST, DICTIONARY = 3, 24, 50_000
WORD = re.compile(rf"[^\W\d_]{{{SHORTEST},{LONGEST}}}")
# Years from 1900 to 2049, and all their days; separators cost two bits more.
YEARS, DAYS = log2(150), log2(150 * 365.25)
DATES = [(re.compile(rf"(?=({pattern}))"), cost) for pattern, cost in (
    (r"(?:19\d\d|20[0-4]\d)", YEARS),
    (r"(?:19\d\d|20[0-4]\d)(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])", DAYS),
    (r"(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])(?:19\d\d|20[0-4]\d)", DAYS),
    (r"(?:19\d\d|20[0-4]\d)([-./])(?:0?[1-9]|1[0-2])\2(?:0?[1-9]|[12]\d|3[01])", DAYS + 2),
    (r"(?:0?[1-9]|[12]\d|3[01])([-./])(?:0?[1-9]|1[0-2])\2(?:19\d\d|20[0-4]\d)", DAYS + 2))]
# Rows of a keyboard; a key also touches the one below it and that one's left neighbour.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
WALK, PERIOD = 32, 16


def steps() -> dict[str, object]:
    """The direction of every step from a key to one that touches it, or along the alphabet."""
    found: dict[str, object] = {}
    for r, row in enumerate(KEYBOARD):
        for c, key in enumerate(row):
            for down, right in ((0, 1), (1, 0), (1, -1)):
                other = KEYBOARD[r + down][c + right:c + right + 1] if r + down < len(KEYBOARD) and c + right >= 0 else ""
                if other:
                    found |= {key + other: (down, right), other + key: (-down, -right)}
    for a, b in zip(ascii_lowercase, ascii_lowercase[1:]):
        found = {a + b: "onward", b + a: "back"} | found
    return found


STEPS = steps()


def character_cost(c: str) -> float:
    """The bits to guess one character of its class."""
    return log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


def capitals_cost(word: str) -> float:
    """The bits to guess which letters are capitals: none, the first, all or any."""
    return 0.0 if word.islower() else 1.0 if word.isupper() or word[1:].islower() else float(len(word))


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The bits that the cheapest way to guess ``value`` needs; 0 for an empty one.

    ``ranks`` gives the place of known words, from 1. The time grows with the value's length only.
    """
    size, low = len(value), value.lower()
    if len(low) != size:
        low = value
    dates: dict[int, list[tuple[int, float]]] = {}
    for pattern, cost in DATES:
        for m in pattern.finditer(value):
            dates.setdefault(m.end(1), []).append((m.start(1), cost))
    best = [0.0] * (size + 1)
    tried = float("inf")  # the cheapest way that ends in a span tried character by character
    same = [0] * (PERIOD + 1)  # how long the value has repeated itself at each period
    start, before, turns = 0, None, 0  # where the present walk began, its last step, and the turns of all walks so far
    course = [0] * (size + 1)  # those turns up to each key
    for end in range(1, size + 1):
        tried = min(tried, best[end - 1] + KIND) + character_cost(value[end - 1])
        least = tried
        for begin in range(max(0, end - LONGEST), end - SHORTEST + 1):
            if rank := ranks.get(low[begin:end]):
                least = min(least, best[begin] + KIND + log2(rank) + capitals_cost(value[begin:end]))
        for begin, cost in dates.get(end, ()):
            least = min(least, best[begin] + KIND + cost)
        for period in range(1, min(PERIOD, end - 1) + 1):
            same[period] = same[period] + 1 if value[end - 1] == value[end - 1 - period] else 0
            if again := same[period] // period:
                least = min(least, best[end - again * period] + KIND + log2(again + 1))
        step = STEPS.get(low[end - 2:end]) if end > 1 else None
        if not step:
            start = end - 1
        elif step != before:
            turns += 1
        before, course[end] = step, turns
        for begin in range(max(start, end - WALK), end - 3):
            bends = turns - course[begin + 2]
            least = min(least, best[begin] + KIND + log2(47 * (end - begin)) + bends * log2(4 * (end - begin)))
        best[end] = least
    return best[size]


def formatted(text: str) -> list[tuple[str, int, int]]:
    """Secrets known by their format: kind, start and end in code points, by start, then kind.

    Matches of one kind do not overlap; one that is too short is dropped, and nothing is sought in it again.
    """
    low, found = text.lower(), []
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Where values in credential contexts stand, without the punctuation that follows them."""
    low = text.lower()
    if any(hint in low for hint in HINTS):
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastgroup)
            if m.lastgroup == "bare":
                end = start + len(text[start:end].rstrip(AROUND))
            if end > start:
                yield start, end


def scan(text: str, ranks: dict[str, int]) -> tuple[list, list]:
    """The secrets known by format, and the values beyond them that are too hard to guess for a placeholder."""
    base = formatted(text)
    inside = lambda start, end: any(a <= start and end <= b for _, a, b in base)
    return base, [("guess", a, b) for a, b in credential_values(text)
                  if not inside(a, b) and guess_cost(text[a:b], ranks) >= SECRET]


def rank_words(docs: DataFrame, most: int = DICTIONARY) -> dict[str, int]:
    """The corpus's ``most`` frequent words with their ranks from 1; words are counted over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame(seen.items(), columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall((text or "").lower()))
                if len(seen) > 1 << 20:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Written first: a direct collect would bring every task's most frequent words to the driver.
    top = settle(counted.orderBy(F.desc("n"), "word").limit(most), "word-ranks").collect()
    return {r["word"]: i for i, r in enumerate(sorted(top, key=lambda r: (-r["n"], r["word"])), 1)}


def find_secrets(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``guessed``, lists of ``kind``, ``start`` and ``end``.

    Offsets are code points, the end exclusive. ``base`` holds what the formats find, ``guessed``
    the other values in credential contexts whose guess cost is ``SECRET`` bits or more. ``ranks``
    comes from ``rank_words``. A null or empty text has no secrets; repeated rows are scanned each.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)  # at most ``most`` words

    def found(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t or "", known.value) for t in text], columns=["base", "guessed"])

    return docs.select("doc_id", F.pandas_udf(found, f"base {SPANS}, guessed {SPANS}")("text").alias("f")).select("doc_id", "f.*")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]).alias("rank"), s["end"], s["kind"])))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
