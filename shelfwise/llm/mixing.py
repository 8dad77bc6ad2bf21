"""Mix data sources to target weights using Pareto order sampling.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. To fill the
remainder, documents are ranked by their random odds divided by their inclusion odds, and the lowest
ranks are selected (Rosén, "On sampling with probability proportional to size", J. Stat. Plan.
Inference, 1997). The sample size is fixed in the same unit as the targets. Measured in words, each
source ends up within half a document of its target; with a size of 1 per document, this is classic
fixed-size sampling.

Running totals in rank order are computed over range partitions, so a large source is distributed
across all tasks. Only each source's cutoff rank is joined back to the documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED, uniform_draw
from shelfwise.llm.columns import array_literal, index_range, text_or_empty, words
from shelfwise.llm.copies import number_duplicates
from shelfwise.operators.joins import counted_join
from shelfwise.operators.ranking import number_rows, with_running_totals
from shelfwise.sources.scratch import materialize

MAX_COPIES = 3


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    weight = array_literal(weight_cycle, "double")[
        (F.col("number") % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds or replaces ``size``, the per-source ``source_size`` and ``target``, and ``copies``.

    The fraction ``share`` of the total size is allocated to sources in proportion to ``weights``, a
    table of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. A null source is treated as a
    separate source, and a source without a positive weight contributes nothing.

    ``size`` is an integer that defaults to the word count; null counts as 0. Within a source, the
    probability of an extra copy scales with ``importance``, flattened as needed to stay below 1.
    The default importance grows with the logarithm of the size. Random draws are derived from
    ``doc_id`` and ``text``, so rows with a null or shared ID are sampled independently. Duplicate
    rows tie on rank; if the cutoff falls among them, only as many as needed are selected.
    """
    size = F.size(words(text_or_empty())) if size is None else size
    # Wrap the join key in a struct so that null sources match each other.
    stratum = F.struct("source").alias("stratum")
    custom_importance = (
        F.lit(None) if importance is None else F.greatest(importance, F.lit(1e-6))
    )
    key_columns = ["doc_id", "text"] if "text" in docs.columns else ["doc_id"]
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        stratum,
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        custom_importance.cast("double").alias("importance"),
        uniform_draw(seed, "mix", *key_columns).alias("draw"),
    ).withColumn("importance", F.coalesce("importance", F.log(F.col("size") + 2)))

    doc_stats = materialize(sized_docs.drop("row"))
    sources = materialize(
        _allocate_source_targets(
            doc_stats, weights.select(stratum, "weight"), share, max_copies
        )
    )
    n_sources = sources.count()
    cutoffs = _find_cutoff_ranks(
        counted_join(doc_stats, sources, n_sources, "stratum"), sources
    )
    sources = materialize(sources.join(cutoffs, "stratum", "left"))

    is_selected = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    sample = counted_join(sized_docs, sources, n_sources, "stratum").withColumn(
        "drawn", is_selected
    )
    if not sources.filter("last_share < 1").isEmpty():
        sample = _break_cutoff_ties(sample)
    added_columns = ["size", "source_size", "target"]
    return sample.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(*added_columns, "copies").columns
        ),
        *added_columns,
        (F.col("whole_copies") + F.col("drawn").cast("int")).alias("copies"),
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return mix_plan.withColumn("copy", F.explode(index_range(F.col("copies"))))


def _allocate_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies and linear inclusion probability function."""
    # Sum as decimal so that the result does not depend on row order.
    weighted_importance = (F.col("size") * F.col("importance")).cast("decimal(38,9)")
    sources = doc_stats.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(weighted_importance).cast("double"), F.sum("size")).alias(
            "mean_importance"
        ),
        F.max("importance").alias("max_importance"),
    )
    weights = weights.groupBy("stratum").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "stratum", "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    size = F.col("source_size")
    mean = F.col("mean_importance")
    max_target = (max_copies * size).cast("double")
    target = F.least(
        F.col("weight") * _solve_target_per_weight(sources, share, max_target),
        max_target,
    )
    sampling_rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    fraction = sampling_rate - F.floor(sampling_rate)
    max_slope = F.try_divide(
        1 - fraction, F.greatest(F.col("max_importance") - mean, F.lit(0.0))
    )
    return sources.select(
        "stratum",
        "source_size",
        "mean_importance",
        target.alias("target"),
        F.floor(sampling_rate).cast("int").alias("whole_copies"),
        fraction.alias("fraction"),
        F.least(F.try_divide(fraction, mean), max_slope).alias("slope"),
    )


def _solve_target_per_weight(
    sources: DataFrame, share: float, max_target: Column
) -> float:
    """Find the target per unit weight by water-filling, so uncapped sources absorb the excess."""
    target_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * target_per_weight >= max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else target_per_weight
        )
        if next_estimate <= target_per_weight:
            return target_per_weight
        target_per_weight = next_estimate


def _pareto_rank() -> Column:
    draw = F.col("draw")
    inclusion_prob = F.col("fraction") + F.col("slope") * (
        F.col("importance") - F.col("mean_importance")
    )
    rank = F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)
    return F.coalesce(rank, F.lit(float("inf")))


def _find_cutoff_ranks(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff rank that brings each source's sample closest to its target size.

    Sources with an empty sample are omitted. ``last_share`` is the fraction of the rows tied at
    ``last_rank`` that belong in the sample.
    """
    sample_target = (F.col("fraction") * F.col("source_size")).alias("wanted")
    ranked = doc_stats.groupBy(
        "stratum", _pareto_rank().alias("rank"), sample_target
    ).agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    # NaN sorts after every rank, so these rows reset the running total to 0 for the next source.
    reset_rows = sources.select(
        "stratum", F.lit(float("nan")), F.lit(None), -F.col("source_size"), F.lit(1)
    )
    running_totals = with_running_totals(
        ranked.union(reset_rows), ["stratum", "rank"], "size"
    )
    n_rows = F.col("n_rows")
    remaining_size = F.col("wanted") - F.col("size_before")
    row_size = F.col("size") / n_rows
    n_selected = F.least(n_rows, F.ceil(F.try_divide(remaining_size, row_size) - 0.5))
    selected_by_stratum = running_totals.filter(row_size / 2 < remaining_size).groupBy(
        "stratum"
    )
    return selected_by_stratum.agg(
        F.max("rank").alias("last_rank"),
        F.max_by(n_selected / n_rows, "rank").alias("last_share"),
    )


def _break_cutoff_ties(sample: DataFrame) -> DataFrame:
    """Mark only the ``last_share`` fraction of duplicate rows tied at the cutoff as ``drawn``."""
    share = F.col("last_share")
    is_cutoff_tie = ((share < 1) & (_pareto_rank() == F.col("last_rank"))).eqNullSafe(
        True
    )
    is_selected = F.col("copy") + 0.5 < share * F.col("n_copies")
    numbered = number_duplicates(sample.filter(is_cutoff_tie)).withColumn(
        "drawn", is_selected
    )
    return sample.filter(~is_cutoff_tie).union(numbered.select(*sample.columns))
