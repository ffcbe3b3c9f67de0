"""Toxicity scores from weak supervision.

Many cheap voters (slices of a lexicon found in labelled rows, and writing
patterns) look at each training text.  A generative label model, fitted
without labels, estimates how often every voter fires on toxic and on clean
texts and which voters fire together beyond that; its posterior labels train
a linear classifier over words and word beginnings, which scores all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]{3,}")
STEMS = (4, 5)
_FULL_SHARE = 300  # a label says less about each term of a text with more terms than this
LEXICON_VOTERS = 12
PATTERN_VOTERS = (
    re.compile(r"\b(?:you|du|tu|vous|usted)\b[^.!?\n]{0,20}\b(?:are|re|bist|es|êtes)\b[^.!?\n]{0,30}!", re.I),
    re.compile(r"!!|\?!"),
    re.compile(r"(?:\b[A-ZÀ-Þ]{3,}\b[ ,!]*){3,}"),
    re.compile(r"\b\w+[*#@$]{2,}\w*\b"),
)


def terms_of(word: str) -> list[str]:
    """The word itself and, marked with a dash, how it begins."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def text_terms(text: str | None) -> set[str]:
    return {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}


@dataclass
class LabelModel:
    """Two-class generative model of binary votes.

    Voters are independent given the class except inside a block; voters that
    stay correlated given the class are joined into blocks of up to three,
    whose joint votes have one table.
    """

    blocks: list[list[int]] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)  # per block: joint vote x class
    prior: float = 0.1

    def _cells(self, votes: np.ndarray, block: list[int]) -> np.ndarray:
        return votes[:, block] @ (1 << np.arange(len(block)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the toxic class for each row of votes."""
        log_odds = np.full(len(votes), math.log(self.prior / (1 - self.prior)))
        for block, table in zip(self.blocks, self.tables):
            ratio = np.log(table[:, 1] / table[:, 0])
            log_odds += ratio[self._cells(votes, block)]
        return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))

    def _maximise(self, votes: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> None:
        self.prior = float(np.clip((rows @ toxic) / rows.sum(), 1e-4, 0.5))
        self.tables = []
        for block in self.blocks:
            cells, size = self._cells(votes, block), 1 << len(block)
            table = np.stack([np.bincount(cells, rows * w, size) for w in (1 - toxic, toxic)], axis=1) + 0.1
            self.tables.append(table / table.sum(axis=0))

    def fit(self, votes: np.ndarray, steps: int = 40, joined: float = 0.25) -> np.ndarray:
        """Fit by expectation-maximisation; returns the posterior of each row."""
        patterns, which, rows = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
        which, lexicon = which.ravel(), patterns[:, :LEXICON_VOTERS].sum(axis=1)
        start = np.where(lexicon >= 2, 0.95, np.where(lexicon == 1, 0.5, 0.02))
        self.blocks = [[j] for j in range(votes.shape[1])]
        for last in (False, True):
            toxic = start
            for _ in range(steps):
                self._maximise(patterns, rows, toxic)
                toxic = self.posterior(patterns)
            if not last:
                self._join_correlated(patterns, rows, toxic, joined)
        return toxic[which]

    def _join_correlated(self, votes: np.ndarray, rows: np.ndarray, toxic: np.ndarray, least: float) -> None:
        left = np.zeros((votes.shape[1],) * 2)
        for weight in (rows * toxic, rows * (1 - toxic)):
            if weight.sum() > 20:
                centred = votes - weight @ votes / weight.sum()
                spread = (centred * weight[:, None]).T @ centred / weight.sum()
                deviation = np.sqrt(np.diag(spread)) + 1e-3
                left = np.maximum(left, np.abs(spread / np.outer(deviation, deviation)))
        block = {j: [j] for j in range(len(left))}
        for i, j in sorted(zip(*np.triu_indices(len(left), 1)), key=lambda ij: -left[ij]):
            if left[i, j] >= least and block[i] is not block[j] and len(block[i]) + len(block[j]) <= 3:
                block[i].extend(block[j])
                for k in block[j]:
                    block[k] = block[i]
        self.blocks = list({id(b): b for b in block.values()}.values())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the linear classifier by term; a few thousand at most."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        seen: dict[str, tuple[str, ...]] = {}
        return pd.Series([self._score(t, seen) for t in texts], dtype="float64")

    def _score(self, text: str | None, seen: dict[str, tuple[str, ...]]) -> float:
        hits: set[str] = set()
        for word in set(WORD.findall((text or "").lower())):
            known = seen.get(word)
            if known is None:
                if len(seen) > 300_000:
                    seen.clear()
                known = seen[word] = tuple(t for t in terms_of(word) if t in self.weights)
            hits.update(known)
        z = self.bias + math.fsum(self.weights[t] for t in hits)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _train_linear(rows: list[np.ndarray], target: np.ndarray, size: int, passes: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features and soft labels, by accelerated gradient steps."""
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    row, column = np.repeat(np.arange(len(rows)), counts), np.concatenate(rows).astype(np.int64)
    rate, ridge = 4 / (1 + np.quantile(counts, 0.99)), 1e-4
    w = np.zeros(size + 1)
    ahead, momentum = w.copy(), 1.0
    for _ in range(passes):
        z = ahead[-1] + np.bincount(row, ahead[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.r_[np.bincount(column, error[row], size), error.sum()] / len(rows)
        slope[:-1] += ridge * ahead[:-1]
        new, grown = ahead - rate * slope, (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - w)
        w, momentum = new, grown
    return w[:-1], float(w[-1])


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(rows["text"], rows["toxic"]):
            found, side = text_terms(text), toxic if label else clean
            share = min(1.0, _FULL_SHARE / max(1, len(found)))
            for term in found:
                side[term] += share
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 3_000) -> ToxicityModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0/1) covers.

    About `max_rows` labels, chosen by a hash of their id, are used, so they
    can be sent to all tasks; labels without an id or value are left out, and
    an id labelled twice is toxic if one label says so.  A term is a feature
    if one in a hundred toxic or clean texts has it and its rates differ at
    least e^2-fold; common words would only add up over long texts.  Without
    toxic and clean rows to tell apart, every text scores 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    total = labels.count()
    if total > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_rows / total))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    n_toxic, n_clean = labelled.select(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel({}, -30.0)

    rate = lambda hits, n: (F.col(hits) + 0.5) / (n + 1)
    terms = (labelled.select("text", "toxic").mapInPandas(_count_terms, "term string, toxic double, clean double")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= 0.01 * n_toxic) | (F.col("clean") >= 0.01 * n_clean))
             .withColumn("log_odds", F.log(rate("toxic", n_toxic) / rate("clean", n_clean)))
             .where(F.abs("log_odds") >= 2)
             .withColumn("weight", F.abs("log_odds") * F.sqrt(F.col("toxic") / n_toxic + F.col("clean") / n_clean))
             .orderBy(F.desc("weight"), "term").limit(max_terms).collect())
    number = {r.term: k for k, r in enumerate(terms)}
    lexicon = {r.term: k % LEXICON_VOTERS for k, r in enumerate(r for r in terms if r.log_odds > 3)}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [text_terms(t) for t in rows["text"]]
            patterns = [sum(1 << LEXICON_VOTERS + k for k, p in enumerate(PATTERN_VOTERS) if p.search(t or "")) for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "terms": [sorted(number[t] for t in f if t in number) for f in found],
                "votes": [p | sum(1 << v for v in {lexicon[t] for t in f if t in lexicon}) for f, p in zip(found, patterns)],
            })

    sample = (labelled.select("doc_id", "text")
              .mapInPandas(features, "doc_id long, terms array<int>, votes long").toPandas().sort_values("doc_id"))
    votes = (sample["votes"].to_numpy()[:, None] >> np.arange(LEXICON_VOTERS + len(PATTERN_VOTERS))) & 1
    posterior = LabelModel().fit(votes.astype(np.int64))
    weights, bias = _train_linear([np.asarray(t, np.int64) for t in sample["terms"]], posterior, len(number))
    return ToxicityModel({t: float(weights[k]) for t, k in number.items() if abs(weights[k]) > 1e-3}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """`score` (0 to 1) and `predicted` (1 from `threshold` on) beside every column of `docs`.

    Null and empty texts get the score of a text without known words.
    Columns of the input named score or predicted are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
