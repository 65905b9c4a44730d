"""Favourite-colour jobs: votes in, colour counts with retraction out.

Two input forms exist:

- vote *lines* ``user,colour`` with no key: keep values with a comma, split
  at every comma (trailing empty pieces dropped, at least two pieces
  needed), re-key by the lower-cased first piece, take the lower-cased second
  piece as colour;
- *keyed* votes: the record key is the user exactly as given
  (case-sensitive, untrimmed), the value lower-cased is the colour.

Colours are never trimmed (" red" is not "red") and only colours on the
allow-list count; a disallowed vote is filtered *before* the table, so it
leaves the user's earlier vote standing.  The count per colour is then
"latest vote per user, then users per colour", with an emptied colour kept
at zero.  The changelog forms replay every intermediate count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import text, timeframes
from keyedlog.operators import scans, sketches, tables
from keyedlog.session import scratch_path
from keyedlog.sinks import stored, writers
from keyedlog.sources import records as src

LOG = logging.getLogger(__name__)

#: Colours the line-based job allows.
LINE_COLOURS = ("green", "blue", "red")
#: Colours the keyed job allows.
KEYED_COLOURS = ("green", "blue", "red", "black", "yellow")


def comma_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value contains a comma; values unchanged, nulls dropped."""
    return lines.filter(F.col(value).contains(","))


def _pieces(value: str = "value"):
    return text.split_keep_leading(value, ",")


def vote_colour_field(lines: DataFrame, value: str = "value") -> DataFrame:
    """``seq, colour``: the lower-cased second comma-separated field."""
    p = _pieces(value)
    return (comma_lines(lines, value)
            .select("seq", p.alias("_p"))
            .filter(F.size("_p") >= 2)
            .select("seq", text.lower_text(F.col("_p")[1]).alias("colour")))


def rekey_votes_by_user(lines: DataFrame, value: str = "value") -> DataFrame:
    """``seq, key, value``: the key is the lower-cased first field."""
    p = _pieces(value)
    return (comma_lines(lines, value)
            .select("seq", F.col(value), p.alias("_p"))
            .filter(F.size("_p") >= 2)
            .select("seq", text.lower_text(F.col("_p")[0]).alias("key"), F.col(value)))


def split_vote_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``seq, key, value`` split at the first comma, nothing else changed.

    A value without a comma (or null) gets a null key and stays whole.
    """
    k, v = text.split_first(F.col(value), ",")
    return lines.select("seq", k.alias("key"), v.alias("value"))


def line_votes(lines: DataFrame, allowed: Sequence[str] = LINE_COLOURS) -> DataFrame:
    """Kept votes from vote lines: ``seq, user, colour`` (plus ``ts``)."""
    p = _pieces("value")
    d = (comma_lines(lines)
         .select("seq", "ts", p.alias("_p"))
         .filter(F.size("_p") >= 2)
         .select("seq", "ts",
                 text.lower_text(F.col("_p")[0]).alias("user"),
                 text.lower_text(F.col("_p")[1]).alias("colour")))
    return d.filter(F.col("colour").isin(list(allowed)))


def colour_switches(kept: DataFrame, block_width: int | None = None) -> DataFrame:
    """``from_colour, to_colour, switches, users``: how often users change between two colours."""
    block = scans.seq_block("seq", block_width) if block_width else None
    votes = scans.previous_values(kept.select("seq", "user", "colour"), ["user"], ["seq"], ["colour"], block=block)
    return (votes.filter(F.col("prev_colour") != F.col("colour"))
            .groupBy(F.col("prev_colour").alias("from_colour"), F.col("colour").alias("to_colour"), "user")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_colour", "to_colour")
            .agg(F.sum("n").alias("switches"), F.count(F.lit(1)).alias("users")))


def colour_switches_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = src.read_table(spark, folder, "vote_lines")
    return colour_switches(line_votes(lines), scans.block_width(lines.select("seq"), "seq"))


def allowed_colour_votes(votes: DataFrame, allowed: Sequence[str] = KEYED_COLOURS) -> DataFrame:
    """``seq, key, colour`` for keyed votes whose lower-cased value is allowed."""
    return (votes.select("seq", "key", text.lower_text("value").alias("colour"))
            .filter(F.col("colour").isin(list(allowed))))


def keyed_votes(votes: DataFrame, allowed: Sequence[str] = KEYED_COLOURS) -> DataFrame:
    """Kept keyed votes: ``seq, user, colour`` (plus ``ts``); null keys dropped."""
    return (votes.filter(F.col("key").isNotNull())
            .select("seq", "ts", F.col("key").alias("user"), text.lower_text("value").alias("colour"))
            .filter(F.col("colour").isin(list(allowed))))


def colour_counts(kept: DataFrame) -> DataFrame:
    """``colour, count`` of users by current colour, zeros kept.

    Kept votes only carry allow-listed colours, so the colours each user
    ever chose form a small set and the counts need one read of the votes.
    """
    return tables.regroup_count(kept, "user", "colour", ["seq"], bounded_groups=True)


def colour_changelog(kept: DataFrame, block_width: int | None = None) -> DataFrame:
    """``seq, step, colour, count`` for every change, subtraction first."""
    return tables.regroup_changelog(kept, "user", "colour", "seq", block_width=block_width)


def hourly_trend(kept: DataFrame) -> DataFrame:
    """``hour_start, colour, votes, voters`` over every kept vote (no retraction)."""
    return (kept.withColumn("hour_start", timeframes.floor_time("ts", 3600))
            .groupBy("hour_start", "colour")
            .agg(F.count(F.lit(1)).alias("votes"), F.countDistinct("user").alias("voters")))


def union_vote_sources(lines: DataFrame, votes: DataFrame) -> DataFrame:
    """Both vote topics as one stream of ``source, seq, key, value, ts``."""
    k, v = text.split_first(F.col("value"), ",")
    left = lines.select(F.lit("vote_lines").alias("source"), "seq", k.alias("key"),
                        v.alias("value"), "ts")
    right = votes.select(F.lit("keyed_votes").alias("source"), "seq", "key", "value", "ts")
    return src.union_topics(left, right)


def daily_voters(lines: DataFrame, votes: DataFrame, lg_k: int = 14) -> DataFrame:
    """``day_start, voters``: estimated distinct users per UTC day.

    One HLL sketch per day and source, then a union of the sketches per
    day, so sources (or batches) can be sketched separately and merged.
    """
    p = _pieces("value")
    from_lines = (comma_lines(lines).select("ts", p.alias("_p"))
                  .filter(F.size("_p") >= 2)
                  .select("ts", text.lower_text(F.col("_p")[0]).alias("user")))
    from_keys = votes.filter(F.col("key").isNotNull()).select("ts", F.col("key").alias("user"))
    sk = []
    for part in (from_lines, from_keys):
        sk.append(part.withColumn("day_start", timeframes.floor_time("ts", 86400))
                  .groupBy("day_start").agg(sketches.hll_sketch("user", lg_k).alias("sk")))
    both = sk[0].unionByName(sk[1])
    return both.groupBy("day_start").agg(
        F.hll_sketch_estimate(sketches.merge_sketches("sk")).cast("double").alias("voters"))


def tap_metrics(lines: DataFrame, observation: Observation | None = None,
                value: str = "value") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while observing rows, nulls and comma values.

    The metrics are collected by Spark as a side output of whatever action
    runs the returned DataFrame (``observation.get`` after it completes).
    """
    obs = observation or Observation("vote_metrics")
    out = lines.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(value).isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col(value).contains(","), 1)).alias("comma_values"))
    return out, obs


def merge_latest_votes(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of keyed votes into a stored latest-vote table.

    The batch's latest row per key (by ``seq``) replaces the stored row when
    it is newer, or deletes the key when its value is null; keys absent from
    the batch keep their row.  The stored table is versioned (see
    :mod:`keyedlog.sinks.stored`); a batch id already applied changes
    nothing.  Returns the current table ``key, value, seq``.
    """
    if batch_id in stored.applied_batches(spark, store):
        return stored.current(spark, store)
    latest = tables.latest_by_key(batch, "key", ["seq"], values=["value"], keep_deletes=True) \
        .select("key", "value", "seq")
    old = stored.current(spark, store)
    if old is None:
        merged = latest.filter(F.col("value").isNotNull())
    else:
        o, b = old.alias("o"), latest.alias("b")
        take_b = F.col("b.seq").isNotNull() & (F.col("o.seq").isNull() | (F.col("b.seq") > F.col("o.seq")))
        merged = (o.join(b, F.col("o.key") == F.col("b.key"), "full_outer")
                  .select(F.coalesce(F.col("o.key"), F.col("b.key")).alias("key"),
                          F.when(take_b, F.col("b.value")).otherwise(F.col("o.value")).alias("value"),
                          F.when(take_b, F.col("b.seq")).otherwise(F.col("o.seq")).alias("seq"))
                  .filter(F.col("value").isNotNull()))
    stored.commit(spark, store, merged, batch_id)
    return stored.current(spark, store)


# Reference SQL (DuckDB, tables as views) used to test the plans above.  The
# keyed colour queries lower-case only the colour: DuckDB's simple case
# mapping and the full mapping agree on every string whose lower-case form is
# an allow-listed colour, so those queries have SQL; queries that lower-case
# users or words (final sigma, dotted capital I) do not.

COMMA_LINES_SQL = """
SELECT seq, value FROM vote_lines WHERE contains(value, ',')
"""

SPLIT_VOTE_LINES_SQL = """
SELECT seq,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) END AS key,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) ELSE value END AS value
FROM vote_lines
"""

LATEST_VOTE_PER_USER_SQL = """
SELECT key, value, seq FROM (
  SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM keyed_votes WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

COLOUR_COUNTS_WITH_DELETES_SQL = """
WITH cur AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM keyed_votes WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL),
seen AS (SELECT DISTINCT value FROM keyed_votes WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT s.value, CAST(count(c.key) AS BIGINT) AS count
FROM seen s LEFT JOIN cur c ON s.value = c.value
GROUP BY s.value
"""

VOTE_TABLE_CHANGELOG_SQL = """
SELECT key, seq, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old_value, value AS new_value
FROM keyed_votes WHERE key IS NOT NULL
"""

UNION_VOTE_SOURCES_SQL = """
SELECT 'vote_lines' AS source, seq,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) END AS key,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) ELSE value END AS value,
       ts
FROM vote_lines
UNION ALL
SELECT 'keyed_votes' AS source, seq, key, value, ts FROM keyed_votes
"""

KEPT_KEYED_VOTES_SQL = """
SELECT seq, ts, key, lower(value) AS colour FROM keyed_votes
WHERE key IS NOT NULL AND lower(value) IN ('green', 'blue', 'red', 'black', 'yellow')
"""

ALLOWED_COLOUR_VOTES_SQL = """
SELECT seq, key, lower(value) AS colour FROM keyed_votes
WHERE lower(value) IN ('green', 'blue', 'red', 'black', 'yellow')
"""


def _colour_counts_sql(kept: str) -> str:
    """Users per current colour over the kept votes ``kept``, zeros kept."""
    return f"""
WITH kept AS ({kept}),
cur AS (SELECT key, arg_max(colour, seq) AS colour FROM kept GROUP BY key),
named AS (SELECT DISTINCT colour FROM kept)
SELECT n.colour, CAST(count(c.key) AS BIGINT) AS count
FROM named n LEFT JOIN cur c ON n.colour = c.colour
GROUP BY n.colour
"""


FAVOURITE_COLOUR_KEYED_SQL = _colour_counts_sql(KEPT_KEYED_VOTES_SQL)

COLOUR_COUNTS_AS_OF_SQL = _colour_counts_sql(
    f"SELECT * FROM ({KEPT_KEYED_VOTES_SQL}) WHERE ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'")

def _changelog_sql(votes: str, value: str) -> str:
    """Running count per ``value`` after each vote in seq order: step 0 takes
    the user off the old value, step 1 adds them to the new one (a null new
    value only subtracts)."""
    return f"""
WITH v AS (SELECT seq, {value} AS new, lag({value}) OVER (PARTITION BY key ORDER BY seq) AS old FROM ({votes})),
d AS (SELECT seq, 0 AS step, old AS {value}, -1 AS delta FROM v WHERE old IS NOT NULL
      UNION ALL
      SELECT seq, 1 AS step, new AS {value}, 1 AS delta FROM v WHERE new IS NOT NULL)
SELECT seq, step, {value},
       CAST(sum(delta) OVER (PARTITION BY {value} ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM d
"""


FAVOURITE_COLOUR_KEYED_CHANGELOG_SQL = _changelog_sql(KEPT_KEYED_VOTES_SQL, "colour")

COLOUR_CHANGELOG_WITH_DELETES_SQL = _changelog_sql(
    "SELECT seq, key, value FROM keyed_votes WHERE key IS NOT NULL", "value")

VOTE_HOURLY_TREND_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, colour,
       CAST(count(*) AS BIGINT) AS votes, CAST(count(DISTINCT key) AS BIGINT) AS voters
FROM ({KEPT_KEYED_VOTES_SQL}) GROUP BY 1, 2
"""


# Entry points over a folder of stored topics -------------------------------------------

def _lines(spark, folder):
    return src.read_table(spark, folder, "vote_lines")


def _keyed(spark, folder):
    return src.read_table(spark, folder, "keyed_votes")


def comma_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return comma_lines(_lines(spark, folder)).select("seq", "value")


def vote_colour_field_job(spark: SparkSession, folder: str) -> DataFrame:
    return vote_colour_field(_lines(spark, folder))


def rekey_votes_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return rekey_votes_by_user(_lines(spark, folder))


def split_vote_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_vote_lines(_lines(spark, folder))


def favourite_colour_lines_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Users per current colour, written to a table with one row per colour."""
    return writers.publish(colour_counts(line_votes(_lines(spark, folder))), "colour-counts", output)


def favourite_colour_lines_changelog_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every update of the colour counts, written to a changelog in order."""
    lines = _lines(spark, folder)
    changes = colour_changelog(line_votes(lines), block_width=scans.block_width(lines.select("seq"), "seq"))
    return writers.publish(changes.orderBy("seq", "step"), "colour-changelog", output)


def allowed_colour_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    return allowed_colour_votes(_keyed(spark, folder))


def favourite_colour_keyed_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """As :func:`favourite_colour_lines_job`, from the keyed votes."""
    return writers.publish(colour_counts(keyed_votes(_keyed(spark, folder))), "colour-counts", output)


def favourite_colour_keyed_changelog_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """As :func:`favourite_colour_lines_changelog_job`, from the keyed votes."""
    votes = _keyed(spark, folder)
    changes = colour_changelog(keyed_votes(votes), block_width=scans.block_width(votes.select("seq"), "seq"))
    return writers.publish(changes.orderBy("seq", "step"), "colour-changelog", output)


def latest_vote_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return tables.latest_by_key(_keyed(spark, folder), "key", ["seq"], values=["value"]) \
        .select("key", "value", "seq")


def colour_counts_with_deletes_job(spark: SparkSession, folder: str) -> DataFrame:
    return tables.regroup_count(_keyed(spark, folder), "key", "value", ["seq"])


def colour_changelog_with_deletes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every intermediate count of :func:`colour_counts_with_deletes_job`:
    keys exact, values unchanged, a null value deletes the key and emits only
    the subtraction.  Columns ``seq, step, value, count``."""
    votes = _keyed(spark, folder)
    width = scans.block_width(votes.select("seq"), "seq")
    return tables.regroup_changelog(votes, "key", "value", "seq", block_width=width)


def vote_table_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    votes = _keyed(spark, folder)
    width = scans.block_width(votes.select("seq"), "seq")
    block = scans.seq_block("seq", width) if width else None
    out = tables.table_changelog(votes, "key", ["seq"], "value", block=block)
    return out.select("key", "seq", "old_value", "new_value")


def colour_counts_as_of_job(spark: SparkSession, folder: str,
                            cut: str = "2026-03-16T00:00:00Z") -> DataFrame:
    votes = _keyed(spark, folder).filter(F.col("ts") <= F.lit(cut).cast("timestamp"))
    return colour_counts(keyed_votes(votes))


def favourite_colour_lines_as_of_job(spark: SparkSession, folder: str,
                                     cut: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Line-based colour counts over the vote lines with ``ts`` at or before
    the cut time."""
    lines = _lines(spark, folder).filter(F.col("ts") <= F.lit(cut).cast("timestamp"))
    return colour_counts(line_votes(lines))


def vote_hourly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_trend(keyed_votes(_keyed(spark, folder)))


def union_vote_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_vote_sources(_lines(spark, folder), _keyed(spark, folder))


def approx_distinct_voters_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_voters(_lines(spark, folder), _keyed(spark, folder))


def stage_votes(kept: DataFrame, location: str) -> DataFrame:
    """Write the re-keyed votes ``seq, user, colour`` to ``location`` and read
    them back as the input of the table step."""
    return writers.stage(kept.select("seq", "user", "colour"), location)


def stage_user_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_votes(line_votes(_lines(spark, folder)), scratch_path(spark, "user-votes"))


def tap_vote_metrics_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The vote lines, unchanged; their metrics are logged once the lines are written."""
    tapped, metrics = tap_metrics(_lines(spark, folder))
    lines = writers.publish(tapped.select("seq", "value"), "vote-lines", output)
    LOG.info("vote metrics: %s", metrics.get)
    return lines
