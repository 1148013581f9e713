"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, the most frequent first. A
document's own list is compared with every profile: each of its n-grams counts by how far its
rank is out of place, and one that the profile lacks counts as far as can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.corpus import texts

UNKNOWN = "und"
PROFILE = 400
# Characters are 21-bit numbers, so three of them make one 63-bit number.
SHIFT = 21


class Letters:
    """Turns text into n-grams of one to three letters; a word's ends count as spaces."""

    def __init__(self):
        self.is_letter = np.array([chr(i).isalpha() for i in range(0x110000)])

    def grams(self, text: str) -> np.ndarray:
        codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        letter = self.is_letter[codes]
        codes = np.where(letter, codes, 32)
        pairs = codes[:-1] << SHIFT | codes[1:]
        triples = codes[:-2] << 2 * SHIFT | pairs[1:]
        return np.concatenate([codes[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]])


def joined(texts: pd.Series, size: int = 1 << 20) -> Iterator[str]:
    """The texts in strings of about ``size`` characters or one text, so that counting needs little memory."""
    part, length = [], 0
    for text in texts:
        part.append(text)
        length += len(text)
        if length >= size:
            yield " ".join(part)
            part, length = [], 0
    yield " ".join(part)


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every non-null ``lang``, from all rows of ``docs``.

    Tasks count before anything is shuffled; only the profiles reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for text in joined(rows["text"]):
                    grams, n = np.unique(letters.grams(text), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counted = docs.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


class Classifier:
    """Holds the profiles as one sorted table of n-grams with a column of ranks per language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.letters = Letters()
        self.langs = sorted(profiles)
        self.size = max((len(p) for p in profiles.values()), default=0)
        self.known = np.unique(np.concatenate([*profiles.values(), np.array([-1])]))
        self.ranks = np.full((len(self.known), len(self.langs)), -1, np.int64)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, first by name among equals, and one minus its distance's share of the largest."""
        grams = self.letters.grams(text or "")
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        grams, n = np.unique(grams, return_counts=True)
        grams = grams[np.argsort(-n, kind="stable")[:self.size]]
        at = np.searchsorted(self.known, grams)
        at[at == len(self.known)] = 0
        ranks = np.where((self.known[at] == grams)[:, None], self.ranks[at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (self.size * len(grams)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Only the text is looked at. A text that is null or has no letter, and any text when there
    are no profiles, is ``und`` with score 0.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(profiles)
        for batch in batches:
            yield pd.DataFrame([classifier.predict(t) for t in batch], columns=["lang_pred", "score"])

    udf = F.pandas_udf(predict, "lang_pred string, score double")
    return texts(docs).select("doc_id", udf("text").alias("p")).select("doc_id", "p.*")
