"""Mixing sources to target weights.

The mix is as large as the corpus. Each source gets a share by its weight, but
no more than ``most_epochs`` times its own size; what the capped sources leave
is shared among the others by weight until nobody is above their cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which a source's documents fall by hash while the cut for its last epoch is found.
_BUCKETS = 4096
#: Parts into which a source's documents fall when they meet its plan.
_SALTS = 64


def count_words(text: Column) -> Column:
    """Words between ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources take ``weights`` in turn, ordered by code point with null last.
    Water rises at the same level ``target / weight`` everywhere. Taken in the
    order in which they fill up, the first source that has room for its share of
    what the earlier ones leave sets the level; every later one would set a lower.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1))
    caps = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(most_epochs))
    full = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(onward)
    caps = caps.withColumn("_level", level)
    reached = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(reached * F.col("_weight"), F.col("_cap")))
    return caps.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_epochs: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Add to ``docs`` how often the mix takes each: ``copies``, with ``size, source_size, target``.

    A source is taken whole as often as its target holds it; for the rest, its
    documents are taken once more in a seeded random order until the target is
    met as nearly as whole documents allow. Sizes are words. The draw depends
    on ``doc_id`` and ``text`` alone, so reruns agree and equal rows are drawn
    alike. A document without words is kept once per whole epoch. Columns named
    as the added ones, or as ``_mix_…``, are replaced. No rows give no rows.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*added)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.withColumns({"size": count_words(F.col("text")), "_mix_draw": draw})
    sized = sized.withColumn("_mix_bucket", F.pmod("_mix_draw", F.lit(_BUCKETS)))

    # Sums by source and bucket: at most _BUCKETS rows a source, summed before the shuffle.
    facts = sized.select("source", "size", "_mix_draw", "_mix_bucket")
    buckets = facts.groupBy("source", "_mix_bucket").agg(F.sum("size").alias("words"))
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_mix_epochs", epochs)
    targets = targets.withColumn("_mix_rest", F.col("target") - F.col("_mix_epochs") * F.col("source_size"))

    # The bucket in which the rest runs out, and what it still needs there.
    running = Window.partitionBy("source").orderBy("_mix_bucket")
    ends = buckets.withColumn("_until", F.sum("words").over(running)).alias("b")
    same = F.col("b.source").eqNullSafe(F.col("t.source"))
    cut = (
        ends.join(targets.alias("t"), same)
        .where((F.col("_until") > F.col("_mix_rest")) & (F.col("_mix_rest") > 0))
        .groupBy("t.source")
        .agg(F.min(F.struct("_mix_bucket", (F.col("_mix_rest") - F.col("_until") + F.col("words")).alias("need"))).alias("cut"))
        .select("source", F.col("cut._mix_bucket").alias("_mix_cut"), F.col("cut.need").alias("_mix_need"))
    )
    same = F.col("t.source").eqNullSafe(F.col("c.source"))
    plan = targets.alias("t").join(cut.alias("c"), same, "left").drop(F.col("c.source"))

    # Inside that bucket, the draw up to which documents are taken.
    same = F.col("f.source").eqNullSafe(F.col("p.source")) & (F.col("f._mix_bucket") == F.col("p._mix_cut"))
    drawn = Window.partitionBy("f.source").orderBy("_mix_draw")
    last = (
        facts.alias("f")
        .join(plan.alias("p"), same)
        .select("f.source", "_mix_draw", "_mix_need", "size", F.sum("size").over(drawn).alias("_until"))
        .where(F.col("_until") - F.col("size") / 2 <= F.col("_mix_need"))
        .groupBy("source")
        .agg(F.max("_mix_draw").alias("_mix_last"))
    )
    same = F.col("p.source").eqNullSafe(F.col("l.source"))
    plan = plan.alias("p").join(last.alias("l"), same, "left").drop(F.col("l.source"))

    # Each source's plan once per salt, so that the documents of one source spread over many tasks.
    salted = plan.withColumn("_mix_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.pmod("d._mix_draw", F.lit(_SALTS)) == F.col("p._mix_salt"))
    more = (F.col("_mix_bucket") < F.col("_mix_cut")) | (
        (F.col("_mix_bucket") == F.col("_mix_cut")) & (F.col("_mix_draw") <= F.col("_mix_last"))
    )
    copies = F.col("_mix_epochs") + F.coalesce(more, F.lit(False)).cast("long")
    mixed = sized.alias("d").join(salted.alias("p"), same).withColumn("copies", copies)
    return mixed.select(*(F.col(f"d.`{c}`") for c in docs.columns), *added)
