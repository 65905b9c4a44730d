"""Tables for analysis that every new load or batch extends.

Both jobs only add to what is stored.  A load writes folders named by its
number, the one that marks it as done last, so a load that failed half-way is
repeated under the same number and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import scans
from keyedlog.plans import colours, invoices
from keyedlog.session import scratch_path
from keyedlog.sinks import writers

# Flat invoice tables ---------------------------------------------------------------------

ITEM_FIELDS = ("item_code", "item_price", "item_qty", "total_value")


def invoice_rows(inv: DataFrame) -> DataFrame:
    """One flat row per invoice with its ``day`` and delivery address."""
    address = [F.col(f"delivery_address.{f}").alias(f) for f in ("address_line", "city", "pin_code", "contact_number")]
    return inv.select("day", *[c for c in inv.columns if c not in ("day", "delivery_address", "line_items")], *address)


def item_rows(inv: DataFrame) -> DataFrame:
    """One row per line item; ``line`` is its position from 0.  A null item keeps its position."""
    return inv.select("day", "invoice_number", "store_id", "customer_id", F.posexplode("line_items").alias("line", "item")) \
        .select("day", "invoice_number", "line", "store_id", "customer_id", *[f"item.{f}" for f in ITEM_FIELDS])


def load_invoices(spark: SparkSession, inv: DataFrame, store: str) -> None:
    """Load the invoices that ``store`` does not hold yet, by day of creation.

    Late invoices join days loaded before.  An invoice is taken from its first
    record in log order; redeliveries, and a load run again, add nothing.  The
    tables are ``<store>/items`` and ``<store>/invoices``, which is written last
    and says what is loaded.
    """
    loaded = f"{store}/invoices"
    run = (writers.last_batch(spark, loaded) or 0) + 1
    new = invoices.first_invoices(inv)
    earlier = writers.read_batches(spark, loaded)
    if earlier is not None:
        new = new.join(earlier.select("invoice_number"), "invoice_number", "left_anti")
    new = writers.stage(new.withColumn("day", F.to_date("created_time")), scratch_path(spark, "new-invoices"))
    writers.write_batch(item_rows(new), f"{store}/items", run, ["day"])
    writers.write_batch(invoice_rows(new), loaded, run, ["day"])


def loaded_items(spark: SparkSession, store: str) -> DataFrame:
    """The line items of all finished loads."""
    done = writers.last_batch(spark, f"{store}/invoices") or 0
    schema = ("invoice_number long, line int, store_id string, customer_id string, item_code string, "
              "item_price decimal(18,2), item_qty int, total_value decimal(18,2), day date, batch_id long")
    return (writers.read_batches(spark, f"{store}/items", schema, before=done + 1)
            .select("day", "invoice_number", "line", "store_id", "customer_id", *ITEM_FIELDS))


# History of favourite colours --------------------------------------------------------------

def colour_periods(kept: DataFrame, width: int | None = None) -> DataFrame:
    """Unbroken runs of a user's votes for one colour.

    ``user, colour, from_seq, to_seq, votes`` and ``opens``, which marks a
    user's first run.  ``to_seq`` is the vote that ended the run.  With
    ``width`` the votes of a user are split into ranges of ``seq`` of that
    width, so that no task holds all votes of a busy user.
    """
    def block(c: str):
        return scans.seq_block(c, width) if width else None

    votes = scans.previous_values(kept.select("seq", "user", "colour"), ["user"], ["seq"], ["colour"], block=block("seq"))
    begins = F.col("prev_colour").isNull() | (F.col("prev_colour") != F.col("colour"))
    votes = scans.running_aggregate(votes, ["user"], ["seq"], {"from_seq": ("max", F.when(begins, F.col("seq")))},
                                    block=block("seq"))
    runs = votes.groupBy("user", "from_seq").agg(
        F.min("colour").alias("colour"), F.count(F.lit(1)).alias("votes"), F.bool_or(F.col("prev_colour").isNull()).alias("opens"))
    # the next run is the previous one in falling order
    runs = scans.previous_values(runs.withColumn("_back", -F.col("from_seq")), ["user"], ["_back"], ["from_seq"],
                                 block=block("_back"))
    return runs.select("user", "colour", "from_seq", F.col("prev_from_seq").alias("to_seq"), "votes", "opens")


def extend_colour_history(spark: SparkSession, lines: DataFrame, store: str, width: int | None = None) -> None:
    """Add the vote lines after the last stored ``seq`` to the history in ``store``.

    Ended periods never change and are only added to (``<store>/ended``).  The
    current period of each user is a changelog (``<store>/current``), of which a
    batch writes the users it touches.  ``<store>/read`` keeps the last ``seq``
    and is written last; lines up to it are skipped, so merging a batch again
    changes nothing.
    """
    run = (writers.last_batch(spark, f"{store}/read") or 0) + 1
    read = writers.read_batches(spark, f"{store}/read")
    upto = read.agg(F.max("seq")).first()[0] if read is not None else None
    new = lines if upto is None else lines.filter(F.col("seq") > upto)
    fresh = writers.stage(colour_periods(colours.line_votes(new), width), scratch_path(spark, "colour-periods"))
    periods = fresh.drop("opens")
    before = writers.read_changelog(spark, f"{store}/current", ["user"], before=run)
    if before is not None:
        # only a user's first new period can continue or end the stored one
        old = before.select("user", *[F.col(c).alias(f"old_{c}") for c in ("colour", "from_seq", "votes")])
        first = fresh.filter("opens").drop("opens").join(old, "user", "left")
        same = F.coalesce(F.col("colour") == F.col("old_colour"), F.lit(False))
        going_on = first.select("user", "colour", F.when(same, F.col("old_from_seq")).otherwise(F.col("from_seq")).alias("from_seq"),
                                "to_seq", (F.col("votes") + F.when(same, F.col("old_votes")).otherwise(0)).alias("votes"))
        ended = first.filter(F.col("old_colour") != F.col("colour")).select(
            "user", F.col("old_colour").alias("colour"), F.col("old_from_seq").alias("from_seq"),
            F.col("from_seq").alias("to_seq"), F.col("old_votes").alias("votes"))
        periods = fresh.filter("not opens").drop("opens").unionByName(going_on).unionByName(ended)
    writers.write_batch(periods.filter("to_seq is not null"), f"{store}/ended", run)
    writers.write_batch(periods.filter("to_seq is null"), f"{store}/current", run)
    writers.write_batch(new.agg(F.max("seq").alias("seq")), f"{store}/read", run)


def colour_history(spark: SparkSession, store: str) -> DataFrame:
    """All periods of the stored history; ``to_seq`` is null in current ones."""
    done = (writers.last_batch(spark, f"{store}/read") or 0) + 1
    ended = writers.read_batches(spark, f"{store}/ended", before=done).drop("batch_id")
    return ended.unionByName(writers.read_changelog(spark, f"{store}/current", ["user"], before=done))
