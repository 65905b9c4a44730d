"""Mixing sources to target weights by repeating or thinning documents.

Words are totalled per source, every source gets a target share of the whole
corpus, and target / size is the source's repetition rate.  Each document is
emitted floor(rate) times, plus one more time with a probability equal to the
fraction of the rate.  That draw is a hash of the document and a seed, so a
rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyedlog.llm.common import WORD, free_name, saved, small, table

#: No source is repeated more often than this.
MAX_REPEATS = 3.0


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(source: Column) -> Column:
    """1, 2, 3, 1, 2, ... for the sources in code-point order, null last."""
    return ((F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % 3 + 1).cast("double")


def source_targets(docs: DataFrame, text: str = "text", source: str = "source",
                   weight: Column | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` with one row per source.

    The targets add up to the size of the corpus and are in proportion to
    ``weight`` (an expression over ``source``), but none exceeds
    ``max_repeats`` times its source; what a source cannot take is shared
    among the others by weight.

    With the sources ordered by limit / weight, ``level`` at a source is the
    words per unit of weight left for it and all later ones if the earlier
    ones are full.  It rises while sources fill up and falls afterwards, so
    its maximum is the level at which the rest share.  These windows run
    over one row per source, never over documents.
    """
    sizes = (docs.groupBy(F.col(source).alias("source"))
             .agg(F.sum(word_count(F.col(text))).alias("source_size")))
    weighted = (sizes.withColumn("weight", cyclic_weight(F.col("source")) if weight is None else weight)
                .withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / rest
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def copies(rate: Column, seed: int, *identity: Column) -> Column:
    """floor(rate), plus 1 with a probability equal to the fraction of the rate."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` plus ``mix``, a struct of ``source_size, target, copies``.

    ``targets`` is a stored table of :func:`source_targets`; it is broadcast
    if it is small, which also spares a source with most of the documents a
    shuffle.
    """
    plan = small(targets.select(F.col("source").alias("__source"), "source_size", "target"))
    rate = F.when(plan["source_size"] > 0, plan["target"] / plan["source_size"]).otherwise(0.0)
    name = free_name(docs, "mix")
    joined = docs.withColumn("__key", F.col(source)).join(plan, F.col("__key").eqNullSafe(F.col("__source")))
    mix = F.struct(plan["source_size"], plan["target"],
                   copies(rate, seed, F.col(doc_id), F.col(text)).alias("copies"))
    return joined.select(*[docs[c] for c in docs.columns], mix.alias(name))


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it.

    Documents drawn no times are left out.  Documents without words are drawn
    like the others of their source, and left out if the source has no words
    at all.  An empty table stays empty.
    """
    targets = saved(spark, source_targets(docs), "mix-targets")
    mixed = with_copies(docs, targets, seed=seed)
    mix = mixed.columns[-1]
    times = free_name(mixed, "copy")
    return mixed.withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(mix)["copies"].cast("int")))).drop(mix, times)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document of the corpus.

    One row per row of ``documents``: ``doc_id, size`` (words),
    ``source_size, target`` (of its source) and ``taken`` (words, repeats
    counted).  A null text has no words; a null source is a source of its own.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = with_copies(docs, saved(spark, source_targets(docs), "mix-targets"))
    return (mixed.withColumn("size", word_count(F.col("text")))
            .select("doc_id", "size", "mix.source_size", "mix.target",
                    (F.col("size") * F.col("mix.copies")).alias("taken")))
