"""A quality classifier: regularised quadratic discriminant analysis over
document statistics.

Each class is a Gaussian over statistics of the text, transformed so that they
are roughly normal. Means and covariances come from sums that Spark adds up
over all training rows; covariances are shrunk towards their diagonal. A score
is the probability that follows from the difference of the two log densities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint

STATISTICS = ("log_words", "word_length", "word_spread", "upper", "capitals", "digits", "symbols", "stops",
              "repeated_words", "top_word", "line_length", "repeated_lines", "symbol_words", "plain_words")

_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")
_STOPS = re.compile(r"[.,;:?]")
_PLAIN = re.compile(r"[^\W\d_]+[.,;:?]?")


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of
    ``STATISTICS``. Shares become log-odds-like values by a shifted log."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    share = lambda count, of: float(np.log((count + 0.5) / (of + 1)))
    return [
        float(np.log1p(len(words))), float(np.log1p(lengths.mean())), float(np.log1p(lengths.std())),
        share(sum(map(str.isupper, words)), n), share(sum(w[:1].isupper() for w in words), n),
        share(sum(map(str.isdigit, words)), n), share(len(_SYMBOLS.findall(text)), chars),
        share(len(_STOPS.findall(text)), chars), share(len(words) - len(counts), n),
        share(max(counts.values(), default=0), n), float(np.log1p(chars / max(len(lines), 1))),
        share(len(lines) - len(set(lines)), max(len(lines), 1)),
        share(sum(not any(map(str.isalnum, w)) for w in words), n),
        share(sum(1 for w in words if _PLAIN.fullmatch(w)), n),
    ]


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean, Cholesky factor of the covariance
    and half its log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    half_logs: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for prior, mean, factor, half_log in zip(self.priors, self.means, self.factors, self.half_logs):
            z = np.linalg.solve(factor, (rows - mean).T)
            logs.append(prior - half_log - 0.5 * (z ** 2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(training: DataFrame, shrinkage: float = 0.1, floor: float = 1e-3) -> QualityModel:
    """Fit from a frame with ``stats`` and ``label`` (0 or 1).

    Spark returns one row per class: the count, the sums and the sums of
    products. ``shrinkage`` pulls covariances towards their diagonal, ``floor``
    is added to each variance. A class without rows gets the moments of the
    other one; without any rows all scores are one half.
    """
    k = len(STATISTICS)
    stat = lambda i: F.col("stats")[i]
    sums = [F.sum(stat(i)) for i in range(k)] + [F.sum(stat(i) * stat(j)) for i in range(k) for j in range(i + 1)]
    rows = training.where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect()
    moments = {r["label"]: (r["n"], np.array(r["sums"])) for r in rows}
    some = next(iter(moments.values()), (1, np.zeros(k + k * (k + 1) // 2)))
    counts, means, factors = [], [], []
    for label in (0, 1):
        n, total = moments.get(label, some)
        mean = total[:k] / n
        products = np.zeros((k, k))
        products[np.tril_indices(k)] = total[k:] / n
        products = products + products.T - np.diag(products.diagonal())
        covariance = products - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(covariance.diagonal(), 0) + floor)
        counts.append(moments.get(label, (0, None))[0] + 1)
        means.append(mean)
        factors.append(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + floor * np.eye(k)))
    return QualityModel(np.log(np.array(counts) / sum(counts)), np.array(means), np.array(factors),
                        np.array([np.log(f.diagonal()).sum() for f in factors]))


def score(stats: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(np.array(rows.tolist(), float).reshape(-1, len(STATISTICS))))

    return scored(stats)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Rows that the model never learns from: one in ``parts`` by CRC32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, shrinkage: float = 0.1) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1, higher is
    better) and predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and quality (0 or 1) for some documents; those not
    held out train the model. Only the text decides a score, so empty and null
    texts all get the same one. Rows with a null id or label never train; a
    document whose label is repeated trains as often.
    """
    measured = reliable_checkpoint(
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), statistics(F.col("text")).alias("stats")))
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    model = fit(measured.where("NOT held_out").join(known, F.expr("doc_id = labelled")).select("stats", "label"),
                shrinkage)
    scored = measured.withColumn("score", score(F.col("stats"), model))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
