"""Toxicity: gradient-boosted trees over dense features, calibrated.

The features of a text are the densities of insulting words, how often such a
word stands near a second-person pronoun, and the rates of capitals,
punctuation and obfuscated spellings.  The lexicon is a short general list
extended by word beginnings that labelled texts show to be typical of toxic
ones, so that inflected and compound forms count too.
Labelled texts are divided into three parts: one for the lexicon, one for
the trees, and one for the isotonic regression that turns tree scores into
probabilities, so none of the steps trusts what it has seen before.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedlog.llm.common import fold, saved, table

#: Most labelled texts that the model is fitted on.
SAMPLE_ROWS = 30_000
#: Most word beginnings that are learnt from labelled texts, and their lengths.
LEARNT_STEMS = 300
STEM_LETTERS = range(4, 9)
TREES, DEPTH = 15, 3
#: Words between a pronoun and an insult that counts as aimed at someone.
REACH = 5

#: Common English insults.
INSULTS = frozenset("""bastard bitch coward creep disgusting dumb fool freak garbage idiot idiotic imbecile jerk
    liar loser lowlife moron pathetic pig scum scumbag stupid trash ugly useless vermin worthless""".split())
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous
    votre vos usted ustedes ti tus vosotros""".split())

_WORD = re.compile(r"[^\W_]+(?:[@$!*0-9]+[^\W_]+)*")
_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
_CAPITALS = re.compile(r"\b[^\W\d_a-z]{3,}\b")


class Stems(dict):
    """Whether a word begins like one of the stems, remembered per word."""

    def __init__(self, stems: frozenset[str] = frozenset()):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> bool:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = any(word[:k] in self.stems for k in STEM_LETTERS)
        return found


def text_features(text: str | None, learnt: Stems) -> list[float]:
    """Measures of one whole text; an empty text has all zeros."""
    lower = (text or "").lower()
    words = _LETTERS.findall(lower)
    n = len(words)
    if not n:
        return [0.0] * 10
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    typical = sum(map(learnt.__getitem__, words))
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - REACH):i + REACH + 1]) for i in insults)
    odd = [w for w in _WORD.findall(lower) if not w.isalpha() and not w.isdigit()]
    plain = [w.translate(_DISGUISE) for w in odd]
    disguised = sum(w in INSULTS or learnt[w] for w in plain)
    return [
        float(len(insults)), len(insults) / n,
        float(typical), typical / n,
        aimed / n, float(disguised), len(odd) / n,
        len(_CAPITALS.findall(text)) / n,
        sum(map(text.count, "!?")) / n,
        sum(map(text.count, ".,;:")) / n,
    ]


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``text, label, part`` of a bounded sample without the held-out fold.

    A document labelled twice counts as toxic if any label says so.
    """
    labels = (table(spark, folder, "labels").where((fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rate = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(draw < int(rate * 1_000_000))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    return (table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label", part.alias("part")))


def typical_stems(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings much more common in toxic texts than in others."""
    totals = labelled.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not totals["toxic"] or totals["toxic"] == totals["all"]:
        return frozenset()
    shortest, longest = STEM_LETTERS[0], STEM_LETTERS[-1]
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{{shortest},}})"), 1))
    beginnings = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(shortest), F.least(F.lit(longest), F.length(w))), lambda k: F.substring(w, F.lit(1), k)))
    counts = (labelled.select("label", F.explode(F.array_distinct(F.flatten(beginnings))).alias("stem"))
              .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all") - F.col("toxic") + 0.5)
                 * F.lit((totals["all"] - totals["toxic"]) / totals["toxic"]))
    certainty = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("all") - F.col("toxic") + 0.5))
    best = counts.where((F.col("toxic") >= 5) & (odds > 2)).orderBy(certainty.desc(), "stem").limit(LEARNT_STEMS)
    return frozenset(r["stem"] for r in best.select("stem").collect())


def _features(text: Column, stems: frozenset[str]) -> Column:
    learnt = Stems(stems)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t, learnt) for t in texts.to_pylist()], pa.list_(pa.float64()))
    return measure(text)


def score_toxicity(spark: SparkSession, labelled: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``score``, the probability of being toxic.

    ``labelled`` has ``text, label, part`` (0 to 4).  If the labels are all
    alike, or one part lacks a label, every text gets the share of toxic ones.
    """
    stems = typical_stems(labelled.where("part < 2"))
    sample = saved(spark, labelled.where("part >= 2").select(
        _features(F.col("text"), stems).alias("measures"), "label", "part"), "toxicity-sample")
    sample = sample.select(array_to_vector("measures").alias("features"), "label", "part")
    kinds = sample.groupBy((F.col("part") < 4).alias("trees")).agg(
        F.count_distinct("label").alias("labels")).where("labels = 2").count()
    others = [c for c in docs.columns if c != text]
    if kinds < 2:
        share = labelled.agg(F.avg("label")).first()[0] or 0.0
        return docs.select(*others, F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(sample.where("part < 4"))
    margin = vector_to_array("rawPrediction")[1]
    columns = trees.transform(sample.where("part = 4")).select("label", margin.alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin").fit(columns)
    scored = trees.transform(docs.select(*others, array_to_vector(_features(F.col(text), stems)).alias("features")))
    scored = calibration.setPredictionCol("calibrated").transform(scored.withColumn("margin", margin))
    # isotonic steps tie many texts; a trace of the margin keeps their order
    order = 1 / (1 + F.exp(-F.col("margin")))
    return scored.select(*others, (0.99 * F.col("calibrated") + 0.01 * order).alias("score"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the fold whose labels training never reads.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(spark, labelled_texts(spark, folder), docs)
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
