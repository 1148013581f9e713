"""Find toxic spans with a linear-chain conditional random field.

Documents are labelled, their words are not. Words, and beginnings of long words, that stand
much more often in toxic documents than in clean ones are evidence of several levels; where a
toxic document holds one, its word is a toxic token. A two-state conditional random field learns
from these tokens how far to trust each level and how toxic words follow one another. The
marginals of its forward-backward pass give the offending offsets and, summed and calibrated
against the document labels, the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.corpus import settle

WORD = re.compile(r"[^\W\d_]+")
# Letters of a long word that count as its beginning.
STEM = 7
# Log-odds from which evidence is of level 1, 2 and 3, and how many documents' weight the base rate has in them.
LEVELS, PRIOR = (1.0, 2.0, 3.0), 4.0
FEATURES = (len(LEVELS) + 1) ** 2
# Labelled documents of each class that are learned from, about; and tokens in a training sequence.
SAMPLE, SEQUENCE = 10_000, 64


def lower_words(text: str) -> list[str]:
    """The words of a text in lower case, as many as ``WORD`` finds in the text itself."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return WORD.findall(low)


@dataclass
class Lexicon:
    """Levels of evidence, as feature numbers: a word's count once, a beginning's in steps above."""

    words: dict[str, int] = field(default_factory=dict)
    stems: dict[str, int] = field(default_factory=dict)

    def evidence(self, words: list[str]) -> list[tuple[int, int, int]]:
        """Place, feature and the same word's first place, for every word that is evidence."""
        word, stem, first = self.words.get, self.stems.get, {}
        return [(i, f, first.setdefault(w, i)) for i, w in enumerate(words)
                if (f := word(w, 0) + stem(w[:STEM], 0))]


@dataclass
class Model:
    """A lexicon, the field's weights, and the calibration of document scores."""

    lexicon: Lexicon
    emission: np.ndarray
    transition: np.ndarray
    calibration: np.ndarray

    def __post_init__(self):
        # Potentials of the step to a token: rows are the state before, columns the token's (clean, toxic).
        self.steps = [(np.exp(self.transition) * [1.0, np.exp(e)]).tolist() for e in self.emission]
        (a, b), (c, d) = self.steps[0]
        root = ((a - d) ** 2 + 4 * b * c) ** 0.5
        high, low = (a + d + root) / 2, (a + d - root) / 2
        self.ratio = low / high
        self.lasting = [[(a - low) / root, b / root], [c / root, (d - low) / root]]
        self.fading = [[(high - a) / root, -b / root], [-c / root, (high - d) / root]]

    def gap(self, length: int) -> tuple[float, float, float, float]:
        """The product of the steps over so many words without evidence, up to a factor."""
        r, p, q = self.ratio ** length, self.lasting, self.fading
        return p[0][0] + r * q[0][0], p[0][1] + r * q[0][1], p[1][0] + r * q[1][0], p[1][1] + r * q[1][1]

    def marginals(self, evidence: list[tuple[int, int, int]], length: int) -> list[float]:
        """The probability of the toxic state at each place with evidence."""
        forward, x, y, last = [], 1.0, 0.0, -1
        for i, f, _ in evidence:
            a, b, c, d = self.gap(i - last - 1)
            x, y = x * a + y * c, x * b + y * d
            (a, b), (c, d) = self.steps[f]
            x, y = x * a + y * c, x * b + y * d
            x, y, last = x / (x + y), y / (x + y), i
            forward.append((x, y))
        out, u, v, after = [], 1.0, 1.0, length
        for k in range(len(evidence) - 1, -1, -1):
            i = evidence[k][0]
            a, b, c, d = self.gap(after - i - 1)
            u, v = a * u + b * v, c * u + d * v
            x, y = forward[k]
            out.append(y * v / (x * u + y * v))
            (a, b), (c, d) = self.steps[evidence[k][1]]
            u, v = a * u + b * v, c * u + d * v
            u, v, after = u / (u + v), v / (u + v), i
        return out[::-1]

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The document's score and the offsets of its toxic words."""
        words = lower_words(text or "")
        evidence = self.lexicon.evidence(words)
        toxic = self.marginals(evidence, len(words))
        score = float(1 / (1 + np.exp(-document_features(evidence, toxic, len(words)) @ self.calibration)))
        bad = {i for (i, *_), p in zip(evidence, toxic) if p >= 0.5}
        return score, [m.span() for i, m in enumerate(WORD.finditer(text)) if i in bad] if bad else []


def document_features(evidence: list[tuple[int, int, int]], toxic: list[float], length: int) -> np.ndarray:
    """What the document score rests on: expected toxic words, as such and by length.

    A repeated word counts once, with its highest probability.
    """
    highest: dict[int, float] = {}
    for (_, _, first), p in zip(evidence, toxic):
        highest[first] = max(p, highest.get(first, 0.0))
    words = sum(highest.values())
    return np.array([1.0, np.log1p(words), np.log1p(1000 * words / (length + 50))])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model to the ``docs`` that ``labels`` (doc_id, toxic 0 or 1) mark.

    About ``sample`` labels of either class are drawn by a hash of their identifier, and only the
    drawn documents' texts leave the scan. The same text counts once; rows with a null label are
    left out, and a document with both labels is toxic. Without documents of both classes, or
    without words that tell them apart, nothing is toxic and every score is 0.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {label: min(1.0, sample / sizes.get(label, 1)) for label in (0, 1)}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000
    # The drawn labels are about 2 * sample at most, whatever the size of the corpus.
    chosen = settle(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(known.where(drawn)), "doc_id").dropDuplicates(["text"])
                    .withColumn("half", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)).cast("int")), "toxic-sample")

    terms, documents = count_terms(chosen)
    whole = lexicon(terms, documents, (0, 1))
    if len({label for _, label in documents}) < 2 or not (whole.words or whole.stems):
        return Model(Lexicon(), np.zeros(FEATURES), np.array([[0.0, -5.0], [0.0, 0.0]]), np.array([-1000.0, 0.0, 0.0]))
    halves = [lexicon(terms, documents, (1 - half,)) for half in (0, 1)]  # no document is evidence for itself

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every text as consecutive sequences of features, equal ones counted."""
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = lower_words(text)
                features = bytearray(len(words))
                for i, f, _ in halves[half].evidence(words):
                    features[i] = f
                counts.update((toxic, bytes(features[i:i + SEQUENCE])) for i in range(0, len(words), SEQUENCE))
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["toxic", "features", "n"])

    found = chosen.mapInPandas(sequences, "toxic int, features binary, n long").groupBy("toxic", "features").agg(F.sum("n").alias("n"))
    emission, transition = fit_field({(bytes(r["features"]), r["toxic"]): r["n"] for r in found.collect()})
    fitted = [Model(half, emission, transition, np.zeros(3)) for half in halves]

    def documents_seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = lower_words(text)
                evidence = fitted[half].lexicon.evidence(words)
                x = document_features(evidence, fitted[half].marginals(evidence, len(words)), len(words))
                rows.append((toxic, x.tolist()))
            yield pd.DataFrame(rows, columns=["toxic", "x"])

    seen = chosen.mapInPandas(documents_seen, "toxic int, x array<double>").collect()
    model = Model(whole, emission, transition, np.zeros(3))
    x = np.array([r["x"] for r in seen])
    y = np.array([r["toxic"] for r in seen], float)
    model.calibration = fit_logistic(x, y, np.where(y == 1, 1 / share[1], 1 / share[0]))
    return model


def count_terms(chosen: DataFrame) -> tuple[list, dict[tuple[int, int], int]]:
    """In how many documents of each half and label a word or beginning stands, and how many there are.

    Only terms of two toxic documents or more are returned; there are as many as the sample allows.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = set(lower_words(text))
                seen.update((w, False, half, toxic) for w in words)
                seen.update((w, True, half, toxic) for w in {w[:STEM] for w in words if len(w) > STEM})
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["term", "stem", "half", "toxic", "n"])

    cells = [(half, toxic) for half in (0, 1) for toxic in (0, 1)]
    of = lambda half, toxic: F.sum(F.when((F.col("half") == half) & (F.col("toxic") == toxic), F.col("n")).otherwise(0))
    terms = chosen.mapInPandas(count, "term string, stem boolean, half int, toxic int, n long").groupBy("term", "stem") \
        .agg(*[of(*c).alias(f"n{c[0]}{c[1]}") for c in cells]).where("n01 + n11 >= 2").collect()
    sizes = {(r["half"], r["toxic"]): r["count"] for r in chosen.groupBy("half", "toxic").count().collect()}
    return [(r["term"], r["stem"], {c: r[f"n{c[0]}{c[1]}"] for c in cells}) for r in terms], sizes


def lexicon(terms: list, documents: dict[tuple[int, int], int], halves: tuple[int, ...]) -> Lexicon:
    """The evidence that the documents of these halves give."""
    total = [max(1, sum(documents.get((h, label), 0) for h in halves)) for label in (0, 1)]
    share = total[1] / sum(total)
    out = Lexicon()
    for term, stem, n in terms:
        clean, toxic = (sum(n[h, label] for h in halves) for label in (0, 1))
        odds = np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share)) * (1 - share) / share)
        if level := sum(odds >= least for least in LEVELS):
            if stem:
                out.stems[term] = int(level) * (len(LEVELS) + 1)
            else:
                out.words[term] = int(level)
    return out


def fit_field(found: dict[tuple[bytes, int], int], rounds: int = 150, rate: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights by feature and transition weights that make the labelled tokens likeliest.

    A token is toxic if it is evidence in a toxic document. The gradient is the labelled minus
    the expected number of each feature and transition. ``found`` counts the sequences of features
    in documents of either label.
    """
    weight = np.array(list(found.values()), float) / max(1, sum(found.values()))
    width = max((len(s) for s, _ in found), default=1)
    # Rows are places and columns are sequences, so that each step below reads memory in order.
    x = np.frombuffer(b"".join(s.ljust(width, b"\0") for s, _ in found), np.uint8).reshape(-1, width).T.copy()
    there = np.arange(width)[:, None] < np.array([len(s) for s, _ in found], int)
    toxic = (x > 0) & np.array([t == 1 for _, t in found], bool)
    before = np.concatenate([np.zeros((1, x.shape[1]), bool), toxic[:-1]])
    gold = np.concatenate([np.bincount(x[toxic], (weight * toxic)[toxic], FEATURES)[1:],
                           [(weight * (toxic & ~before)).sum(), (weight * (toxic & before)).sum()]])
    theta, mean, spread = np.concatenate([np.zeros(FEATURES - 1), [-3.0, -3.0]]), 0.0, 0.0
    evident = x > 0
    features = x[evident]
    for step in range(1, rounds + 1):
        emission, enter, stay = np.append(0.0, theta[:-2]), np.exp(theta[-2]), np.exp(theta[-1])
        push = np.exp(emission)[x]
        clean, bad = np.ones(x.shape[1]), np.zeros(x.shape[1])
        states = []
        for i in range(width):
            states.append((clean, bad))
            b = (clean * enter + bad * stay) * push[i]
            bad = b / (clean + bad + b)
            clean = 1 - bad
        later_clean, later_bad = np.ones(x.shape[1]), np.ones(x.shape[1])
        expected, marginal = np.zeros_like(theta), np.empty(x.shape)
        for i in range(width - 1, -1, -1):
            clean, bad = states[i]
            into = push[i] * later_bad
            enters, stays = clean * enter * into, bad * stay * into
            share = weight * there[i] / (enters + stays + (clean + bad) * later_clean)
            expected[-2:] += enters @ share, stays @ share
            marginal[i] = (enters + stays) * share
            a, b = later_clean + enter * into, later_clean + stay * into
            later_clean, later_bad = np.where(there[i], a / (a + b), later_clean), np.where(there[i], b / (a + b), later_bad)
        expected[:-2] = np.bincount(features, marginal[evident], FEATURES)[1:]
        slope = gold - expected - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta + rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return np.append(0.0, theta[:-2]), np.array([[0.0, theta[-2]], [0.0, theta[-1]]])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a slight pull to zero."""
    theta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(theta))
        theta = theta + np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * theta)
    return theta


def toxicity(text: Column, model: Model) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (toxic words, start and end in code points).

    A null text counts as the empty one, which has no spans.
    """
    def score(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in text], columns=["score", "spans"])

    return F.pandas_udf(score, "score double, spans array<struct<start:int,end:int>>")(text)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every document; only the text is looked at."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("s")).select("doc_id", "s.*")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(F.col("text"), model)["score"] < threshold)
