"""Text quality scores from compression with class dictionaries.

Two zstandard dictionaries are built, one from text labelled good and one from text
labelled bad. A text that resembles one class compresses better with that class's
dictionary, so the difference of the two sizes, as a share of their sum, tells the
classes apart without tokens or features. A logistic curve turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
DICTIONARY_BYTES = 110_000
LEVEL = 3


def _dictionary(texts: Sequence[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(texts), level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: their plain text serves as well
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


@dataclass
class CompressionClassifier:
    """Class dictionaries and the curve from size difference to probability.

    Without dictionaries, when a class had no labelled text, every score is ``prior``.
    """

    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    intercept: float = 0.0
    prior: float = 0.5

    def differences(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text, how much smaller it gets with the good dictionary: -1 to 1, 0 if empty.

        Long texts are compressed in blocks that each start from the dictionary, so its
        influence does not fade along the text. Every byte counts.
        """
        packers = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if raw := (text or "").encode():
                blocks = [raw[at:at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
                good, bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
                out[i] = (bad - good) / (bad + good)
        return out

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        if not (self.good and self.bad):
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -500, 500)))


def _logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression with a slight ridge (Newton's method)."""
    scale = x.std() or 1.0
    a, w = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (weight * (y - p)) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])


def fit_classifier(docs: DataFrame, labels: DataFrame, texts_per_class: int = 2000, max_bytes: int = 32_768) -> CompressionClassifier:
    """Fit on a bounded sample: at most ``texts_per_class`` labelled texts of each class.

    ``docs`` needs doc_id and text, ``labels`` doc_id and ``quality`` (1 good, 0 bad; NULL
    is no label). The sample is the first ids in hash order, so it is the same on every
    run. Texts above ``max_bytes`` UTF-8 bytes are left out of the sample (never of the
    scoring). One half builds the dictionaries and the other half the curve, weighted by
    the class shares among all labels.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(shares) < 2:
        return CompressionClassifier(prior=float(next(iter(shares), 0.5)))
    picks = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class) for q in (0, 1)]
    # The picked ids are at most twice texts_per_class rows, whatever the size of the corpus.
    chosen = F.broadcast(picks[0].unionByName(picks[1]))
    rows = (docs.where(F.octet_length("text").between(1, max_bytes)).select("doc_id", "text").join(chosen, "doc_id")
            .select("quality", "text", F.xxhash64("doc_id").alias("at")).limit(4 * texts_per_class).toPandas().sort_values(["at", "text"]))
    halves = {q: rows.text[rows.quality == q].tolist() for q in (0, 1)}
    if not all(halves.values()):
        return CompressionClassifier(prior=shares[1] / (shares[0] + shares[1]))
    model = CompressionClassifier(good=_dictionary([t.encode() for t in halves[1][::2]]), bad=_dictionary([t.encode() for t in halves[0][::2]]))
    held = {q: halves[q][1::2] or halves[q] for q in (0, 1)}
    x = model.differences(held[0] + held[1])
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    weight = np.repeat([shares[q] / sum(shares.values()) / len(held[q]) * len(x) for q in (0, 1)], [len(held[0]), len(held[1])])
    model.slope, model.intercept = _logistic_fit(x, y, weight)
    return model


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """Probability, 0 to 1, that ``text`` is of good quality; a NULL text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(texts.tolist()))

    return score(text)
