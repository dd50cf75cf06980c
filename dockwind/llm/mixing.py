"""Mix sources to target weights by upsampling and downsampling, without sorting or shuffling text.

Each source's target is a number of full epochs plus a remainder. The remainder is sampled by taking
documents whose hash is below a threshold, found from a histogram of sizes by source and hash bucket
that is refined only in the bucket containing the threshold. All budgets use the same hash, so the
mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dockwind.llm.columns import (
    HASH_SPACE,
    pack_row,
    uniform_hash,
    unpack_row,
    word_count,
)
from dockwind.llm.cuts import find_weighted_cuts
from dockwind.workspace import fits_broadcast, scratch, written

MAX_EPOCHS = 3


def named_weights(weights: Mapping[str | None, float], others: float = 0) -> Column:
    """Look up each source's weight by name, defaulting to `others` for unlisted sources."""
    weight_cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(float(others)))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    *,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size` and the per-budget arrays `targets` and `copies` to the documents.

    `weight` is an expression over `source` and `source_size`, such as `named_weights`,
    `cyclic_weights` or a power of the size. Each budget is a multiple of the total size and is
    allocated by weight. Targets are capped at `max_epochs` times the source size, with the excess
    redistributed to other sources. A source's sampled size is within half a document of its target.
    `size` defaults to the word count of `text`.

    Null is treated as its own source, null or negative sizes count as 0, and sources with no weight
    or size get no copies. Rows with the same `doc_id`, or with a null id and the same size, get the
    same number of copies. Existing columns with any of the four output names are overwritten.
    """
    plan_df = _build_mix_plan(docs, weight, budgets, max_epochs, size, seed)
    return unpack_row(plan_df, "size", "source_size", "targets", "copies")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    *,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies that `plan_mix` assigns it."""
    plan_df = _build_mix_plan(docs, weight, [budget], max_epochs, size, seed)
    repeats = array_repeat(lit(0), col("copies")[0])
    return unpack_row(plan_df.select("row", explode(repeats)))


def _build_mix_plan(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_epochs: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    size = word_count(col("text")) if size is None else size
    packed_df = pack_row(
        docs,
        source=col("source"),
        group=xxhash64("source"),
        size=greatest(size.cast("bigint"), lit(0)),
        draw=uniform_hash(lit(seed), "doc_id", when(isnull("doc_id"), size)),
    )
    with scratch(docs.sparkSession) as materialise:
        points = materialise(
            packed_df.select("source", "group", "draw", col("size").alias("weight"))
        )
        sources = points.groupBy("group").agg(
            F.min("source").alias("source"), F.sum("weight").alias("source_size")
        )
        targets = materialise(
            _compute_targets(sources.withColumn("weight", weight), budgets, max_epochs)
        )
        can_broadcast = fits_broadcast(targets)
        cut_targets = targets.filter("wanted > 0").select(
            "group",
            "budget_no",
            "wanted",
            lit(0).alias("low"),
            lit(HASH_SPACE).alias("high"),
        )
        cuts = find_weighted_cuts(
            points, cut_targets, col("draw"), materialise, few_goals=can_broadcast
        )
        rule = struct(
            "budget_no", "target", "epochs", coalesce("cut", lit(0)).alias("cut")
        )
        rules = written(
            targets.join(cuts, ["group", "budget_no"], "left")
            .groupBy("group", "source_size")
            .agg(sort_array(collect_list(rule)).alias("rules"))
        )
    copies = transform(
        "rules", lambda r: r["epochs"] + (col("draw") < r["cut"]).cast("int")
    )
    return packed_df.join(
        broadcast(rules) if can_broadcast else rules, "group"
    ).withColumns({"targets": col("rules.target"), "copies": copies})


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and a `wanted` remainder.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Assuming all earlier
    sources are saturated gives each source a candidate level (size per unit weight) for the rest.
    The actual level is the maximum of these candidates.
    """
    cap = col("source_size") * float(max_epochs)
    saturation_window = Window.partitionBy("budget_no").orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "group"
    )
    budget_window = Window.partitionBy("budget_no")
    budget = col("budget") * F.sum("source_size").over(budget_window)
    preceding_caps = F.sum(cap).over(saturation_window) - cap
    reverse_window = Window.partitionBy("budget_no").orderBy(
        try_divide(cap, col("weight")).desc_nulls_first(), desc("group")
    )
    level = try_divide(budget - preceding_caps, F.sum("weight").over(reverse_window))
    allocation = coalesce(F.max("level").over(budget_window) * col("weight"), lit(0.0))
    exploded_budgets = posexplode(lit([float(value) for value in budgets]))
    return (
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .select("*", exploded_budgets.alias("budget_no", "budget"))
        .withColumn("level", level)
        .withColumn("target", least(cap, allocation))
        .selectExpr(
            "group",
            "source_size",
            "budget_no",
            "target",
            "int(bigint(round(target)) div greatest(source_size, 1)) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS wanted",
        )
    )
