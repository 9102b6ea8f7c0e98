"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target size.  Whole passes over a source come first; the rest of its target
is filled by documents in the order of Efraimidis and Spirakis: each document draws an
exponential key, scaled by its quality weight, and the smallest keys are taken until their sizes
add up to what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)
#: Slices to each doubling of the key.  A slice expects at most 1/4000 of the documents of a weight, whatever the weight.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of blank-separated words as long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight in [0.05, 1]: share of characters that are letters or blanks."""
    odd = F.regexp_count(text, F.lit(r"[^\p{L} \n]"))
    share = 1 - odd / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.lit(0.05), F.coalesce(share, F.lit(0.05)))


def least_weight(weight: Column) -> Column:
    """The weight, or 0.0001 where it is smaller or missing."""
    return F.greatest(F.lit(1e-4), F.coalesce(F.nanvl(weight, F.lit(0.0)), F.lit(0.0)))


def exponential_key(identity: Column, weight: Column, seed: int) -> Column:
    """Exponential variate with rate ``weight``, drawn by hashing ``identity``: reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code-point order (NULL last) weigh ``cycle``, repeated.  The targets share the sum
    of all sizes by weight; none is above ``most`` times its source's size, and what that cuts off
    is shared again by weight among the others.  In the order of cap per weight, the capped
    sources come first, so running sums find the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    up_to = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(cycle))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place)).withColumn(
        "level", most * F.col("source_size") / F.col("weight")
    )
    # What is left for this source and those after it, per unit of weight, when all before it are capped.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(up_to), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0))
    shared = weighed.withColumn("share", left / weights)
    # The first source below its cap sees the highest such share; it holds for all after it.
    open_share = F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything)
    return shared.withColumn("open_share", open_share).select(
        "source",
        "source_size",
        F.least(most * F.col("source_size"), F.coalesce("open_share", F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cycle: tuple[float, ...] = CYCLE,
    most: float = 3.0,
    seed: int = 17,
    row_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source, source_size, target, copies, taken``.

    ``size`` counts words and ``taken`` is ``copies`` times that.  Documents are taken whole; the one
    at the end of a source's budget is taken if that brings the source nearer to its target.
    NULL or empty texts have size 0 and are never taken; a NULL source is a source of its own;
    repeated rows are separate documents with one draw, taken in a fixed order.  An empty table
    gives an empty result.  Ids may be NULL or repeated: ``row_col`` names a column that tells rows
    apart, and the result has it too.

    ``weight_col`` names the quality weights; without it the share of letters serves.  A weight below 0.0001, NULL or
    NaN counts as 0.0001.

    The keys of a source are cut into slices by their logarithm, as a weight only shifts that.  Slice totals place all
    slices but one wholly inside or outside the budget, so no task orders a whole source, however
    large.  Only ids, sizes and keys are shuffled.
    """
    row = [row_col] if row_col else []
    weights = [F.col(weight_col).cast("double").alias("weight")] if weight_col else []
    documents = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("body"), *weights, *row
    )
    identity = F.struct("doc_id", F.xxhash64("body"))
    weight = least_weight(F.col("weight")) if weight_col else letter_share(F.col("body"))
    draws = cut_lineage(
        documents.select(
            "doc_id",
            "source",
            word_count(F.col("body")).alias("size"),
            exponential_key(identity, weight, seed).alias("key"),
            *row,
        ).withColumn("slice", F.floor(F.log2(F.greatest("key", F.lit(1e-300))) * SLICES))
    )
    slices = draws.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), cycle, most)
    budgets = targets.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    ).withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(in_source), F.lit(0)))
    plan = placed.alias("p").join(budgets.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source"))).select(
        "p.source", "p.slice", "p.slice_size", "p.before", "b.source_size", "b.target", "b.passes", "b.budget"
    )
    in_order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size", *row)
    in_slice = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = draws.withColumn("within", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    start = F.col("p.before") + F.col("r.within")
    extra = (F.col("r.size") > 0) & (start + F.col("r.size") / 2 <= F.col("p.budget"))
    return (
        rows.alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.slice") == F.col("p.slice")))
        .select(
            "r.doc_id",
            "r.size",
            "r.source",
            "p.source_size",
            "p.target",
            (F.col("p.passes") + extra.cast("int")).cast("int").alias("copies"),
            *(f"r.{c}" for c in row),
        )
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
