"""Text quality by positive-unlabelled learning.

Labelled data has texts that are known to be good, while the rest of the web
text is a mixture of good and bad.  The classifier is trained on the two
without any bad example: with the share of good texts in the mixture (the
class prior) estimated from the data, the risk on bad texts is the risk of
the mixture minus that of its good part, and the non-negative estimator keeps
that difference from going below zero, which would be overfitting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedlog.llm.common import fold, table

#: Most texts of either kind that the classifier is fitted on.
SAMPLE_ROWS = 15_000
#: A text is kept if it is good with at least this probability.
KEEP_AT = 0.3

_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"


def text_features(text: str | None) -> list[float]:
    """Measures of one whole text; an empty text has all zeros."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * 14
    counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    chars = len(text)
    commonest = max(counts.values())
    return [
        np.log1p(n),
        min(sum(map(len, words)) / n, 30.0),
        len(counts) / n,
        len(counts) / n ** 0.8,
        commonest / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n,
        min(sum(map(text.count, _SYMBOLS)) / n, 5.0),
        text.count("|") / n,
        sum(map(text.count, "0123456789")) / chars,
        sum(map(text.count, ".,;:!?")) / n,
        sum(w[0].isupper() for w in words) / n,
        min(len(lines) / n, 1.0),
        len(set(lines)) / len(lines) if lines else 0.0,
    ]


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in texts], dtype=float).reshape(len(texts), 14)


class Network:
    """One hidden layer over standardised features; gives log-odds."""

    def __init__(self, x: np.ndarray, hidden: int = 24, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(z @ a + b)
        return h @ c + d[0], h, z

    def train(self, x: np.ndarray, slopes, steps: int, rate: float = 0.01) -> "Network":
        """Adam; ``slopes(outputs, rows)`` gives the risk's derivative by output."""
        rng = np.random.default_rng(11)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for t in range(1, steps + 1):
            rows = rng.integers(0, len(x), 2048)
            out, h, z = self.forward(x[rows])
            g = slopes(out, rows)
            back = np.outer(g, self.weights[2]) * (1 - h * h)
            for w, m, v, grad in zip(self.weights, first, second, (z.T @ back, back.sum(0), h.T @ g, np.array([g.sum()]))):
                grad = grad + 1e-4 * w
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        return self


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, n_positive: int, n_unlabelled: int) -> float:
    """Share of positives in the unlabelled texts, from the shares of both above some thresholds.

    The unlabelled texts above any threshold are at least the prior times
    the share of positives above it, so the least ratio of the two shares,
    with room for sampling error, bounds the prior and is attained where
    only positives score.
    """
    slack = np.sqrt(np.log(20) / 2) * (n_positive ** -0.5 + n_unlabelled ** -0.5)
    best = np.argmin(unlabelled / positive + slack / positive)
    return float(np.clip(unlabelled[best] / positive[best], 0.05, 0.98))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, count_above: Callable,
                            steps: int = 1500) -> tuple[Network, float]:
    """A network with minimal non-negative risk, and the class prior it used.

    ``count_above(network, thresholds)`` gives the number of all unlabelled
    texts, and how many of them score at least each threshold.
    """
    x = np.vstack([positive, unlabelled])
    known = np.arange(len(x)) < len(positive)
    half = np.arange(len(x)) % 2 == 0

    def plain(out, rows, inside=np.flatnonzero(half)):
        return (_sigmoid(out) - known[inside[rows]]) / len(out)

    rough = Network(x).train(x[half], plain, 400)
    scores = rough.forward(x[known & ~half])[0]
    thresholds = np.quantile(scores, np.linspace(0.02, 0.9, 45))
    total, above = count_above(rough, thresholds)
    prior = estimate_prior(np.array([(scores >= t).mean() for t in thresholds]), above / total, len(scores), total)

    def slopes(out, rows):
        p = known[rows]
        n_p, n_u = max(1, p.sum()), max(1, (~p).sum())
        risk = np.logaddexp(0, out)  # of calling a text bad when it is good, and so on
        bad = risk[~p].sum() / n_u - prior * risk[p].sum() / n_p
        s = _sigmoid(out)
        on_bad = np.where(p, -prior * s / n_p, s / n_u)
        return -on_bad if bad < 0 else np.where(p, prior * (s - 1) / n_p, 0) + on_bad

    return Network(x).train(x, slopes, steps), prior


def good_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Texts labelled as good, without the fold that is held out."""
    labels = (table(spark, folder, "labels").where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 0))
              .select("doc_id").distinct())
    rate = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(_drawn(F.xxhash64("doc_id"), rate))
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")


def _drawn(value: Column, rate: float) -> Column:
    return F.pmod(value, F.lit(1_000_000)) < int(rate * 1_000_000)


def quality_score(good: DataFrame, docs: DataFrame, text: str = "text"):
    """Fit on ``good`` and ``docs``; returns a column function of a text.

    Both have their texts in ``text``.  About ``SAMPLE_ROWS`` rows of each at
    most are brought to the driver for fitting, as 14 numbers a row; they are
    drawn by all columns, so copies of a text under different ids are drawn one
    by one.  The class prior comes from the scores of all documents.  Without
    good examples or documents, every text scores 1.  Null texts count as
    empty.
    """
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features(texts)), pa.list_(pa.float64()))

    def count_above(network: Network, thresholds: np.ndarray) -> tuple[int, np.ndarray]:
        @F.arrow_udf("int")
        def passed(texts: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(thresholds, network.forward(_features(texts))[0], "right"), pa.int32())

        counts = np.zeros(len(thresholds) + 1, np.int64)
        for row in docs.select(passed(F.col(text)).alias("passed")).groupBy("passed").count().collect():
            counts[row["passed"]] = row["count"]
        return int(counts.sum()), counts[::-1].cumsum()[::-1][1:]

    rate = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    drawn = [F.col(c) for c in ("doc_id", text) if c in docs.columns]
    web = docs.where(_drawn(F.xxhash64(*drawn, F.lit("web")), rate))
    samples = [np.array([r[0] for r in rows.select(measure(F.col(text))).collect()], float) for rows in (good, web)]
    model = fit_positive_unlabelled(*samples, count_above)[0] if min(map(len, samples)) >= 2 else None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(_sigmoid(model.forward(_features(texts))[0]))

    return score


def drop_low_quality(good: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that are probably bad; null texts count as empty."""
    return docs.where(quality_score(good, docs, text)(F.col(text)) >= KEEP_AT)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the fold whose labels training never reads.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    score = quality_score(good_examples(spark, folder), docs)
    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int")))
