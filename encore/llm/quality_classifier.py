"""Quality classifier: regularised quadratic discriminant over statistics of each text.

Each class is a normal distribution over transformed document statistics.  Its covariance is shrunk
towards the diagonal of the pooled one, so that rare classes stay invertible.  The score compares the
two log densities, computed from Mahalanobis distances with Cholesky factors kept in the model.

The model is fitted on every labelled row: each task sums counts, statistics and their products, and
only those sums, whose size depends on the number of statistics alone, reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import quoted, with_results

STATISTICS = (
    "log_words", "word_length", "distinct_words", "top_word", "next_repeats", "pair_repeats", "symbols", "capitals",
    "digits", "lone_marks", "ended_words", "line_words", "repeated_lines", "short_words",
)
SYMBOLS = "#*$%&|<>{}[]=~^_\\@!"


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text in the order of ``STATISTICS``; a missing text counts as empty."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    size = sum(map(len, words))
    pairs = len(set(zip(words, words[1:])))
    share = lambda part, whole=n: math.sqrt(part / max(whole, 1))
    return [
        math.log1p(n),
        math.log(size / n),
        share(len(counts)),
        share(max(counts.values())),
        share(sum(map(str.__eq__, words, words[1:]))),
        share(n - 1 - pairs),
        share(sum(map(text.count, SYMBOLS)), size),
        share(sum(map(str.isupper, words))),
        share(sum(map(text.count, "0123456789")), size),
        share(n - sum(any(map(str.isalnum, w)) for w in counts.elements()) if counts.keys() & {"|", "-", "*", "#"} else 0),
        share(text.count(".") + text.count(",")),
        math.log(n / max(len(lines), 1) + 1),
        share(len(lines) - len(set(lines)), len(lines)),
        share(sum(c for w, c in counts.items() if len(w) <= 3)),
    ]


@dataclass(frozen=True)
class Normal:
    """One class: its mean, the inverse of its covariance's Cholesky factor, and the log of its scale and share."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.offset - 0.5 * np.einsum("ij,ij->i", z, z)


@dataclass(frozen=True)
class QualityModel:
    poor: Normal
    good: Normal
    temperature: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where the good class is likelier."""
        difference = (self.good.log_density(x) - self.poor.log_density(x)) / self.temperature
        return 0.5 * (1 + np.tanh(difference / 2))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float, temperature: float) -> QualityModel:
    """From each class's number of rows, sums and sums of products; index 1 is the good class."""
    if not (counts > 1).all():
        raise ValueError("both classes need labelled texts")
    means = sums / counts[:, None]
    own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), own, 1)
    floor = np.diag(np.diag(pooled) + 1e-4)
    normals = []
    for n, mean, covariance in zip(counts, means, own):
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * floor)
        offset = math.log(n / counts.sum()) - np.log(np.diag(factor)).sum()
        normals.append(Normal(mean, np.linalg.inv(factor), offset))
    return QualityModel(*normals, temperature)


def class_sums(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each class's row count, sums and sums of products of ``statistics``, by ``label`` 0 or 1."""
    k = len(STATISTICS)

    def add(batches):
        total = np.zeros((2, 1 + k + k * k))
        for batch in batches:
            x = np.array(batch["statistics"].tolist()).reshape(-1, k)
            rows = np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None, :]).reshape(-1, k * k)], axis=1)
            for label in (0, 1):
                total[label] += rows[(batch["label"] == label).to_numpy()].sum(0)
        at = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"label": at[0], "place": at[1], "total": total.ravel()})

    parts = labelled.select("statistics", "label").mapInPandas(add, "label int, place int, total double")
    total = np.zeros((2, 1 + k + k * k))
    for label, place, value in parts.groupBy("label", "place").agg(F.sum("total")).collect():
        total[label, place] = value
    return total[:, 0], total[:, 1 : k + 1], total[:, k + 1 :].reshape(2, k, k)


def score_quality(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, id: str = "doc_id", text: str = "text",
    shrinkage: float = 0.3, temperature: float = 4.0, threshold: float = 0.3,
) -> DataFrame:
    """Adds ``score`` (0 to 1, higher for good texts) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` holds ``id`` and ``quality``, 1 for good texts and 0 for poor ones; other values don't
    count.  ``learn`` selects the labelled rows to learn from and may use ``id`` alone.  The score
    depends on the text only: a NULL text counts as empty.  Where fewer than two rows of a class are
    labelled, nothing can be learnt and every score is 0.5.  Other columns and repeated rows pass through.
    """
    known = labels.select(F.col(quoted(id)).alias("id"), F.col("quality").alias("label")).where("label IN (0, 1)")
    own = documents.select(F.col(quoted(id)).alias(id), F.col(quoted(text)).alias("text"))
    chosen = own if learn is None else own.where(learn)
    measured = with_results(chosen, text, "statistics array<double>", lambda: lambda value: (statistics(value),))
    # Only the statistics are shuffled to their labels, not the texts.
    sums = class_sums(measured.select(F.col(quoted(id)).alias("id"), "statistics").join(known, "id"))
    model = fit(*sums, shrinkage, temperature) if (sums[0] > 1).all() else None

    def prepare():
        def one(value):
            score = float(model.score(np.array([statistics(value)]))[0]) if model else 0.5
            return score, int(score >= threshold)

        return one

    return with_results(documents, text, "score double, predicted int", prepare)
