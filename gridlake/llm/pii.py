"""Find personal data: by format, and by the contexts in which known identifiers stand.

E-mail addresses, IP addresses, card and phone numbers are found by their formats. They seed a
bootstrapping step: the two words before an identifier are a pattern, and so are the two after it.
Patterns and identifiers form a graph, and scores pass along it for a few rounds. Patterns that
mostly accompany identifiers then discover others that no format describes: words with an at sign,
and runs of words with digits that have four digits or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import settle, texts

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Something that could be an identifier: a run of words with digits, or a word with an at sign.
NUMBER = r"[^\s\d@]*+\d[^\s@]*+(?!\S)"
JOINT = r"(?<![,;:.!?])[^\S\n]++(?:[()\[\]/\u2013-]++[^\S\n]++)?"
CANDIDATE = re.compile(rf"(?<!\S)(?:{NUMBER}(?:{JOINT}{NUMBER})*+|[^\s@]*+@\S*+)")
# A name glued to its value, as in "tel:5550199"; it belongs to the context.
LABEL = re.compile(r"(?:[^\W\d_]++[:=]++)++(?!/)")
AROUND = "\"'.,;:!?()[]{}<>"
ITEM = re.compile(r"\n|[^\W_]+")
CONTEXT, LONGEST = 60, 64
SPANS = "array<struct<kind:string,start:int,end:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest addresses; sought from each at sign, so long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        done = domain.end() if domain else at + 1
        if domain:
            yield at - local, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def formatted(text: str) -> list[tuple[str, int, int]]:
    """Identifiers known by their format: kind, start and end in code points, by kind, then start.

    Matches of one kind do not overlap; one that fails its check is dropped, not shortened.
    """
    found = [("email", a, b) for a, b in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            digits = [c for c in m.group() if "0" <= c <= "9"]
            if kind == "ip":
                good = all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))
            elif kind == "card":
                good = 16 <= len(digits) <= 19 and luhn("".join(digits))
            else:
                good = 8 <= len(digits) <= 15
            if good:
                found.append((kind, *m.span()))
    return found


def context(text: str) -> list[str]:
    """The words of a text in lower case; line breaks count as one word, and so do numbers."""
    items = []
    for word in ITEM.findall(text):
        item = "|" if word == "\n" else "0" if any(c.isdigit() for c in word) else word.lower()
        if item not in "|0" or items[-1:] != [item]:
            items.append(item)
    return items


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The two words before a place and the two after it, as patterns; the text's ends are line breaks."""
    before = context("\n" * (start <= CONTEXT) + text[max(0, start - CONTEXT):start])[-2:]
    after = context(text[end:end + CONTEXT] + "\n" * (end + CONTEXT >= len(text)))[:2]
    return [pattern for words, pattern in ((before, " ".join([*before, "_"])), (after, " ".join(["_", *after])))
            if len(words) == 2 and set(words) != {"|", "0"}]


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A candidate without its label and the punctuation around it; a bracket whose partner is inside stays."""
    label = LABEL.match(text, start, end)
    first = label.end() if label else start
    core = text[first:end].lstrip(AROUND)
    a, core = end - len(core), core.rstrip(AROUND)
    b = a + len(core)
    for opening, closing in ("()", "[]", "{}", "<>"):
        if a > first and text[a - 1] == opening and closing in core.partition(opening)[0]:
            a -= 1
        if b < end and text[b] == closing and opening in core.rpartition(closing)[2]:
            b += 1
    return a, b


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What could be an identifier in the stretches between the known ones."""
    at = 0
    for start, end in [*sorted((a, b) for _, a, b in known), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text[at:start]) if start > at else ():
            a, b = trimmed(text, at + m.start(), at + m.end())
            if "@" in text[a:b] and b - a > 1 or sum(c.isdigit() for c in text[a:b]) >= 4:
                yield a, b
        at = max(at, end)


def name_of(identifier: str) -> str:
    """Tells identifiers apart whatever their case; long ones by a digest."""
    name = identifier.lower()
    return name if len(name) <= LONGEST else blake2b(name.encode("utf-8", "replace"), digest_size=16).hexdigest()


def scan(text: str) -> tuple[list, list]:
    """The identifiers found by format, and all that stand in a pattern, known or not, once for each pattern."""
    base = formatted(text)
    places = [*base, *((None, a, b) for a, b in candidates(text, base))]
    return base, [(kind, a, b, pattern, name_of(text[a:b])) for kind, a, b in places for pattern in patterns_around(text, a, b)]


def confident_patterns(seen: DataFrame, rounds: int, confidence: float, seeds: int) -> DataFrame:
    """``pattern``, the ``kind`` it accompanies and its ``score``, computed over the graph of patterns and identifiers.

    A pattern's score for a kind is the sum of its identifiers' scores over their number plus
    one; an identifier's is that of its best pattern, and 1 for one known by its format.
    """
    edges = settle(seen.groupBy("pattern", "name").agg(F.max("kind").alias("kind")), "pii-graph")
    known = edges.where("kind is not null").select("name", "kind").distinct().withColumn("score", F.lit(1.0))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("names"), F.count("kind").alias("seeds")) \
        .where(F.col("seeds") >= seeds)
    links = settle(edges.select("pattern", "name").join(sizes, "pattern"), "pii-links")
    scores = known
    for _ in range(rounds):
        patterns = settle(
            links.join(scores, "name").groupBy("pattern", "kind")
            .agg((F.sum("score") / (F.first("names") + 1)).alias("score")).where(F.col("score") >= confidence / 2),
            "pii-patterns")
        reached = links.select("pattern", "name").join(patterns, "pattern")
        scores = known.unionByName(reached.select("name", "kind", "score")) \
            .groupBy("name", "kind").agg(F.max("score").alias("score"))
    best = F.max(F.struct("score", "kind"))
    return patterns.where(F.col("score") >= confidence).groupBy("pattern").agg(best.alias("best")) \
        .select("pattern", "best.*")


def find_identifiers(docs: DataFrame, rounds: int = 3, confidence: float = 0.5, seeds: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``base`` and ``discovered``.

    Both are lists of ``kind``, ``start`` and ``end`` (code points, end exclusive). ``base`` holds
    what the formats find, ``discovered`` what stands in patterns that scored at least
    ``confidence`` and accompany ``seeds`` identifiers of known format or more; the best one gives the kind. ``text_key`` is the
    XXH64 of the text and tells rows apart that share a ``doc_id``. A null text counts as the
    empty one, which has no identifiers.
    """
    def found(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in text], columns=["base", "seen"])

    scanned = settle(texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.pandas_udf(found, (
            f"base {SPANS}, seen array<struct<kind:string,start:int,end:int,pattern:string,name:string>>"))("text").alias("f"))
        .select("doc_id", "text_key", "f.*"), "pii-scan")
    seen = scanned.select("doc_id", "text_key", F.inline("seen"))
    patterns = confident_patterns(seen, rounds, confidence, seeds)
    more = seen.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("doc_id", "text_key", "start", "end") \
        .agg(F.max(F.struct("score", "kind"))["kind"].alias("kind")).groupBy("doc_id", "text_key") \
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered"))
    row = F.struct("doc_id", "text_key").alias("row")
    more = more.select(row, "discovered")
    return scanned.select("doc_id", "text_key", "base", row).join(more, "row", "left").select(
        "doc_id", "text_key", "base", F.coalesce("discovered", F.array().cast(SPANS)).alias("discovered"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by kind and start."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in brackets; all columns and rows stay.

    ``found`` is the result of ``find_identifiers`` for these documents. Of overlapping spans, the
    one that starts first gives the kind. Texts without identifiers, null ones among them, are untouched.
    """
    def mask(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) for t, s in zip(text, spans)], dtype=object)

    spans = found.select(F.struct("doc_id", "text_key").alias("key"), F.concat("base", "discovered").alias("spans")) \
        .where("size(spans) > 0").dropDuplicates(["key"])
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    # The rows travel as one column, so that their names cannot clash with these.
    joined = docs.select(F.struct("*").alias("row"), key.alias("row_key")).join(spans, F.col("row_key") == F.col("key"), "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.pandas_udf(mask, "string")("row.text", "spans"))
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def masked(text: str | None, spans: list | None) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        elif end <= at:
            continue
        at = end
    return "".join(parts) + text[at:]
