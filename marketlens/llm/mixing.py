"""Mix sources to target weights that change over the training run.

A source's weight is a schedule over training time.  Its integral is the
source's share of all words; the shape of the integral says when they are
needed.  Documents of a source are laid in a fixed random order, as often as
its target takes, and each finds its training position where the cumulative
demand reaches the words laid before it.  Sorting by position gives the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import word_count
from marketlens.session import materialize

MOST_REPEATS = 3
BUCKETS = 4096  # a source's documents are put in order within this many parts of it


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, for one row per source with its ``source_size``.

    Sources in code-point order, a missing one last, weigh 1, 2, 3, repeating, on
    average over the run; weight 1 fades from 1.5 to 0.5, 2 stays, 3 grows from 1.5
    to 4.5.  The words of all sources are shared by weight.  No target exceeds
    ``most_repeats`` times its source; what is over goes to the others by weight,
    until none is above.
    """
    weight = ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double")
    scheduled = sizes.withColumns({"start_weight": weight * (F.lit(2.0) - weight / 2), "end_weight": weight * weight / 2})
    # The integral of a source's schedule over the run is its share.
    weighed = scheduled.withColumn("_w", (F.col("start_weight") + F.col("end_weight")) / 2).withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
    # The smaller a source is for its weight, the sooner it is full.  The first that is not full sets the words per weight.
    by_room = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    full, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(full), F.lit(0.0))
    level = weighed.withColumn("_level", left / F.sum("_w").over(rest)).withColumn("_rank", F.row_number().over(by_room))
    first = F.min_by("_level", F.when(F.col("_cap") / F.col("_w") >= F.col("_level"), F.col("_rank")))
    target = F.least("_cap", F.coalesce(first.over(Window.partitionBy()) * F.col("_w"), F.col("_cap")))
    return level.select("source", "source_size", target.alias("target"), "start_weight", "end_weight")


def position_of(share: Column, start: Column, end: Column) -> Column:
    """When a source whose weight goes evenly from ``start`` to ``end`` has had this share of its words (0 to 1)."""
    needed = share * (start + end) / 2
    return F.when(start == end, share).otherwise((F.sqrt(start * start + (end - start) * needed * 2) - start) / (end - start))


def mix(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: when its source's weight schedule calls for it, and how many of its words the mix takes.

    Returns ``key, source, size, source_size, target, taken, laid, start_weight,
    end_weight, first_position, uses``.  ``uses`` holds the repeat, words and training
    position of each use, and ``taken`` is the sum of their words; a source's sum is its
    rounded target, so one of its documents may be taken in part.  A document that
    is not taken, or has no words, has a NULL position.  Missing texts have size 0, and a
    missing source is a source of its own.  Reruns give the same rows.
    """
    sized = materialize(docs.select(F.col(key).cast("long").alias(key), F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text").cast("string")).alias("size"))
                        .withColumn("_hash", F.xxhash64(key)), "sizes")
    sized = sized.withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = lambda w: F.coalesce(F.sum("_words").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"),
                             earlier(Window.partitionBy("source").orderBy("_bucket")).alias("_before"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "_t")
    within = Window.partitionBy("source", "_bucket").orderBy("_hash", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    laid = laid.join(buckets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b"))) \
        .join(targets, F.col("source").eqNullSafe(F.col("_t"))).withColumn("laid", F.col("_before") + F.col("_within"))
    words, before = F.round("target").cast("long"), lambda repeat: F.col("laid") + repeat * F.col("source_size")
    use = lambda repeat: F.struct(
        repeat.alias("repeat"), F.least(F.col("size"), words - before(repeat)).alias("words"),
        position_of(F.least(F.lit(1.0), before(repeat) / F.col("target")), F.col("start_weight"), F.col("end_weight")).alias("position"))
    # No target asks for more than this many rounds of its source.
    due = F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda repeat: (F.col("size") > 0) & (before(repeat) < words))
    return laid.withColumn("uses", F.transform(due, use)).select(
        key, "source", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda taken, one: taken + one["words"]).alias("taken"),
        "laid", "start_weight", "end_weight", F.get("uses", F.lit(0))["position"].alias("first_position"), "uses")


def training_stream(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every use of every document in training order: ``key, source, repeat, words, position``."""
    return mixed.select(key, "source", F.inline("uses")).orderBy("position", key, "repeat")
