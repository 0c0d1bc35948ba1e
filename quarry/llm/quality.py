"""A quality classifier trained from weak labels, without hand-labelled documents.

Seven overlapping heuristics each vote good, bad or nothing on every document; those that
look for one kind of junk never vote good. The corpus's vote patterns are counted (there
are at most 3**7), and expectation-maximisation over these
counts estimates how each heuristic votes on good and on bad documents, hence its accuracy,
and the probability that a document with a given pattern is good. These probabilities are
the labels of a linear scorer over hashed word features, which then judges every document
by its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import Run, Words, add_columns, byte_class, mix64, per_document, runs, words
from quarry.llm.samples import training_texts
from quarry.sources.tables import read_table, spread_for_parsing

#: Expected number of documents that the scorer is fitted on.
TRAINING_DOCUMENTS = 3000
FEATURE_BITS = 16
LABELLERS = ("odd words", "symbols", "capitals", "exclamations", "tables", "stutter", "variety")

_SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&<>"))
_CAPITALS = byte_class((0x41, 0x5A))
_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
_ODD_END = byte_class(*((ord(c), ord(c)) for c in "#*$%&<>!|=_~^+/\\"))
#: A coarse kind for each byte: lower case, capital, digit, other ASCII by itself, beyond ASCII.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x80:] = 1, 2, 3, 4


def _votes(run: Run, found: Words) -> np.ndarray:
    """One row per document of 0 (bad), 1 (good) or 2 (no vote) per labeller."""
    edges = np.append(run.starts, len(run.data))
    count = np.maximum(np.diff(found.bounds), 1)
    share = lambda table: per_document(table[run.data], edges)
    same = np.zeros(len(found.hash), bool)
    same[1:] = found.hash[1:] == found.hash[:-1]
    symbols = share(_SYMBOLS) / count
    capitals = share(_CAPITALS) / np.maximum(share(_LETTERS), 1)
    bangs = share(byte_class((0x21, 0x21))) / count
    stutter = per_document(same, found.bounds) / count
    pipes = share(byte_class((0x7C, 0x7C))) / count
    odd = per_document(_ODD_END[run.data[np.maximum(found.end - 1, 0)]], found.bounds) / count
    pairs = found.hash.copy()
    pairs[1:] = mix64(found.hash[:-1] + np.uint64(1)) ^ found.hash[1:]
    variety = np.array([len(np.unique(pairs[low:high])) for low, high in zip(found.bounds, found.bounds[1:])]) / count
    never = np.zeros(len(count), bool)
    bad = np.stack([odd > 0.2, symbols > 0.2, capitals > 0.4, bangs > 0.2, pipes > 0.05, stutter > 0.15, variety < 0.3])
    good = np.stack([odd < 0.03, never, never, never, never, stutter < 0.04, variety > 0.6])
    votes = np.where(bad, 0, np.where(good, 1, 2)).T
    votes[np.diff(found.bounds) == 0] = 2
    return votes


def _pattern(votes: np.ndarray) -> np.ndarray:
    return votes @ 3 ** np.arange(votes.shape[1])


def _features(run: Run, found: Words) -> np.ndarray:
    """Three hashed features per word: the word, its outer characters' kinds, and a repetition."""
    last = np.maximum(found.end - 1, found.begin)
    second = np.minimum(found.begin + 1, last)
    outline = _KIND[run.data[found.begin]] << np.uint64(16) | _KIND[run.data[second]] << np.uint64(8) | _KIND[run.data[last]]
    same = np.zeros(len(found.hash), np.uint64)
    same[1:] = found.hash[1:] == found.hash[:-1]
    hashed = np.stack([found.hash, mix64(outline + np.uint64(1 << 32)), mix64(same + np.uint64(1 << 33))], axis=1)
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class WeakLabels:
    """What expectation-maximisation found."""

    good_share: float
    #: P(vote | class) by labeller, class (bad, good) and vote (bad, good, none).
    rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Share of right ones among each labeller's votes."""
        prior = np.array([1 - self.good_share, self.good_share])
        mass = self.rates[:, :, :2] * prior[None, :, None]
        right = mass[:, 0, 0] + mass[:, 1, 1]
        return dict(zip(LABELLERS, (right / np.maximum(mass.sum(axis=(1, 2)), 1e-12)).tolist()))

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that documents with these vote patterns are good."""
        votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
        logs = np.log(self.rates)
        score = np.log([1 - self.good_share, self.good_share]) + sum(
            logs[i][:, votes[:, i]].T for i in range(len(LABELLERS)))
        return 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))


def fit_weak_labels(patterns: np.ndarray, counts: np.ndarray, steps: int = 60) -> WeakLabels:
    """Expectation-maximisation over counted vote patterns."""
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((votes == 0).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        rates = np.empty((len(LABELLERS), 2, 3))
        for i in range(len(LABELLERS)):
            for vote in range(3):
                here = counts * (votes[:, i] == vote)
                rates[i, :, vote] = (here @ (1 - good)) + 0.5, (here @ good) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        share = float((counts @ good + 1) / (counts.sum() + 2))
        labels = WeakLabels(share, rates)
        good = labels.posterior(patterns)
    return labels


def _mean_score(features: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return per_document(weights[features].sum(axis=1), bounds) / np.maximum(np.diff(bounds), 1)


def fit_scorer(documents: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on mean feature counts; the last weight is the constant."""
    size = (1 << FEATURE_BITS) + 1
    index = np.concatenate([i for i, _ in documents])
    value = np.concatenate([v for _, v in documents])
    owner = np.repeat(np.arange(len(documents)), [len(i) for i, _ in documents])
    weights, speed = np.zeros(size), np.zeros(size)
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3)).clip(0.1, 10)
    for _ in range(steps):
        score = np.bincount(owner, value * weights[index], len(documents)) + weights[-1]
        error = (1 / (1 + np.exp(-score.clip(-50, 50))) - good) * balance / len(documents)
        gradient = np.bincount(index, value * error[owner], size)
        gradient[-1] = error.sum()
        speed += gradient ** 2
        weights -= 0.5 * gradient / (np.sqrt(speed) + 1e-8)
    return weights


def score_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``good`` (at least a half).

    The vote counts cover every document; the scorer is fitted on a sample of at most
    ``training_documents`` different texts, chosen by a hash. A null or blank text has quality 0.
    Input columns named like the new ones are replaced.
    """
    spark = docs.sparkSession

    def vote(texts: pa.Array) -> dict:
        return {"pattern": np.concatenate([_pattern(_votes(r, words(r))) for r in runs(texts)] or [np.zeros(0, int)])}

    texts = spread_for_parsing(docs.select(F.col(text).alias("text")))
    counted = add_columns(texts, "text", "pattern INT", vote, keep=[]).groupBy("pattern").count().toPandas()
    if counted.empty:
        return docs.select(*(docs.columns if keep is None else keep), F.lit(0.0).alias("quality"), F.lit(False).alias("good"))
    labels = fit_weak_labels(counted["pattern"].to_numpy(), counted["count"].to_numpy())

    def describe(column: pa.Array) -> dict:
        made = {"pattern": [], "index": [], "value": []}
        for run in runs(column):
            found = words(run)
            features = _features(run, found)
            made["pattern"] += _pattern(_votes(run, found)).tolist()
            for low, high in zip(found.bounds, found.bounds[1:]):
                index, count = np.unique(features[low:high], return_counts=True)
                made["index"].append(index)
                made["value"].append(count / max(high - low, 1))
        return made

    chosen = training_texts(texts, training_documents, int(counted["count"].sum()))
    sample = add_columns(chosen, "text", "pattern INT, index ARRAY<INT>, value ARRAY<FLOAT>", describe, keep=[]).toArrow()
    documents = [(np.asarray(i, np.int64), np.asarray(v, float)) for i, v in
                 zip(sample.column("index").to_pylist(), sample.column("value").to_pylist())]
    good = labels.posterior(np.asarray(sample.column("pattern"))) if documents else np.zeros(0)
    weights = spark.sparkContext.broadcast(fit_scorer(documents, good) if documents else np.zeros((1 << FEATURE_BITS) + 1))

    def judge(column: pa.Array) -> dict:
        out = []
        for run in runs(column):
            found = words(run)
            score = _mean_score(_features(run, found), found.bounds, weights.value) + weights.value[-1]
            out.append(np.where(np.diff(found.bounds) > 0, 1 / (1 + np.exp(-score.clip(-50, 50))), 0.0))
        quality = np.concatenate(out or [np.zeros(0)])
        return {"quality": quality, "good": quality >= 0.5}

    return add_columns(spread_for_parsing(docs), text, "quality DOUBLE, good BOOLEAN", judge, keep)


def document_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_quality(docs, keep=["doc_id"])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier finds good."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return score_quality(rows, keep=["row"]).filter("good").select("row.*")
