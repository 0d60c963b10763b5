"""Mix sources to target weights using Pareto order sampling (Rosén, JSPI 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample, measured in words. Each document has its own inclusion
probability. Documents are ranked by the ratio of their random odds to their inclusion odds, and the
sample takes those with the smallest ratios. The rank cutoff is found with successively finer
histograms, which avoids sorting a source or shuffling text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.rows import left_join_as_struct, checkpoint
from tiergate.llm.text import let, null_to_empty, word_count
from tiergate.sources.scratch import unique_name

# Each histogram refines one bucket of the previous one, so it has at most 256 rows per source.
RANK_BUCKETS = (2**8, 2**16)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` is either a mapping from source name to weight (0 for unlisted sources) or a sequence
    assigned round-robin to sources in code point order, nulls last. The mix targets `share` times
    the corpus word count. No source or document is used more than `max_repeats` times; any shortfall
    from a capped source is redistributed to the others by weight.

    Sampling favors longer documents over stubs, using the score `size / (size + stub_words)`.
    Set `stub_words=0` for uniform sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_repeats: int = 3
    stub_words: int = 100
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share, self.stub_words) < 0
            or self.max_repeats < 1
        ):
            raise InvalidRequest(
                f"{self} needs weights, no negative numbers and one repeat at least"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's sampling plan: `doc_id`, `size`, `source_size`, source `target`, words `taken` and `copies`.

    Sizes are word counts, 0 for null text. A null `source` is treated as a separate source. The result
    depends only on the rows and the seed. Duplicate rows each count and are sampled together. A source
    deviates from its target by at most half the word count of one document and its duplicates.
    """
    records = checkpoint(
        docs.select("doc_id", _sampling_record(recipe).alias("ticket")), "tickets"
    )
    joined, quota = left_join_as_struct(
        records, _compute_quotas(records, recipe), F.col("ticket.key")
    )
    record, quota = F.col("ticket"), F.col(quota)
    return joined.select(
        "doc_id",
        record["size"].alias("size"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (_copy_count(record, quota) * record["size"]).alias("taken"),
        _copy_count(record, quota).alias("copies"),
        record["key"]["source"].alias("source"),
        _inclusion_probability(record, quota).alias("inclusion_probability"),
    )


def mix_documents(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving all columns."""
    records = checkpoint(
        docs.select(_sampling_record(recipe).alias("ticket")), "tickets"
    )
    record_col = unique_name("ticket")
    copy_col = unique_name("copy")
    docs_with_records = docs.withColumn(
        record_col, F.explode(F.array(_sampling_record(recipe)))
    )
    joined, quota_col = left_join_as_struct(
        docs_with_records, _compute_quotas(records, recipe), F.col(record_col)["key"]
    )
    copies = F.array_repeat(
        F.lit(0), _copy_count(F.col(record_col), F.col(quota_col)).cast("int")
    )
    return joined.withColumn(copy_col, F.explode(copies)).drop(
        record_col, quota_col, copy_col
    )


def _sampling_record(recipe: MixConfig) -> Column:
    """Build a struct of a document's sampling inputs. `key` wraps the source in a struct for null-safe joins."""
    doc_hash = F.xxhash64(
        F.lit(recipe.seed), F.col("doc_id").cast("long"), null_to_empty("text")
    )
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52

    def build_record(size: Column) -> Column:
        score = size / (size + recipe.stub_words) if recipe.stub_words else F.lit(1.0)
        source_key = F.struct(F.col("source").cast("string").alias("source"))
        return F.struct(
            source_key.alias("key"),
            size.alias("size"),
            score.alias("score"),
            uniform.alias("uniform"),
        )

    return let(word_count("text"), build_record)


def _inclusion_probability(record: Column, quota: Column) -> Column:
    """Return the probability of one extra copy. Weighted by document size, these sum to the sample's word count."""
    fraction = quota["fraction"]
    return fraction + fraction * (1 - fraction) * (
        record["score"] - quota["mean_score"]
    )


def _rank(record: Column, quota: Column) -> Column:
    """Return Q / (1 + Q), where Q is random odds / inclusion odds. This maps Q to [0, 1] and preserves its order."""
    uniform = record["uniform"]
    inclusion_prob = _inclusion_probability(record, quota)
    numerator = uniform * (1 - inclusion_prob)
    return numerator / (numerator + inclusion_prob * (1 - uniform))


def _copy_count(record: Column, quota: Column) -> Column:
    return quota["certain"] + F.when(
        _rank(record, quota) <= quota["last_rank"], 1
    ).otherwise(0)


def _compute_quotas(records: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`), sampling `fraction` and cutoff (`last_rank`)."""
    # Decimal sums are order-independent, which makes reruns bit-for-bit reproducible.
    weighted_score_sum = F.sum(
        (F.col("score") * F.col("size")).cast("decimal(28,6)")
    ).cast("double")
    source_stats = (
        records.select("ticket.*")
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            (weighted_score_sum / F.greatest(F.sum("size"), F.lit(1))).alias(
                "mean_score"
            ),
        )
    )
    sampling_rate = F.col("target") / F.greatest("source_size", F.lit(1))
    rate_columns = {
        "certain": F.floor(sampling_rate),
        "fraction": sampling_rate - F.floor(sampling_rate),
    }
    quotas = checkpoint(
        _with_targets(source_stats, recipe).withColumns(rate_columns), "targets"
    )
    return checkpoint(
        quotas.join(_compute_rank_cutoffs(records, quotas), "key", "left"), "quotas"
    )


def _with_targets(source_stats: DataFrame, recipe: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap / weight. For each source, assume that exactly the preceding ones
    are saturated and compute the remaining words per unit weight. The maximum is the true fill level.
    """
    weight = F.col("weight")
    cap = (recipe.max_repeats * F.col("source_size")).cast("double")
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "key"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_preceding(total: Column, amount: Column) -> Column:
        return total - F.coalesce(F.sum(amount).over(preceding_window), F.lit(0.0))

    remaining_words = subtract_preceding(
        recipe.share * F.sum("source_size").over(full_window), cap
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            remaining_words, subtract_preceding(F.sum(weight).over(full_window), weight)
        ),
    )
    with_levels = source_stats.withColumn(
        "weight", _source_weight(recipe).cast("double")
    ).withColumn("level", level)
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    return with_levels.select(*source_stats.columns, target.alias("target"))


def _source_weight(recipe: MixConfig) -> Column:
    source = F.col("key.source")
    if isinstance(recipe.weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in recipe.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.array(*[F.lit(float(weight)) for weight in recipe.weights])[
        source_idx % len(recipe.weights)
    ]


def _compute_rank_cutoffs(records: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each sampled source, find the rank cutoff whose cumulative word count is closest to the sample size."""
    joined, quota = left_join_as_struct(records, quotas, F.col("ticket.key"))
    record, quota = F.col("ticket"), F.col(quota)
    ranked = joined.where(quota["fraction"] > 0).select(
        record["key"].alias("key"),
        record["size"].alias("size"),
        _rank(record, quota).alias("rank"),
        (quota["fraction"] * quota["source_size"]).alias("missing"),
    )

    def compute_running_totals(df: DataFrame, *order_cols: str) -> DataFrame:
        word_counts = df.groupBy("key", "missing", *order_cols).agg(
            F.sum("size").alias("words")
        )
        running_total = F.sum("words").over(
            Window.partitionBy("key").orderBy(*order_cols)
        )
        return word_counts.withColumn("before", running_total - F.col("words"))

    shortfall = F.col("missing") - F.col("before")
    for n_buckets in RANK_BUCKETS:
        ranked = ranked.withColumn("bucket", F.floor(F.col("rank") * n_buckets))
        cutoff_rows = compute_running_totals(ranked, "bucket").where(
            (shortfall > 0) & (shortfall <= F.col("words"))
        )
        cutoff_buckets = checkpoint(
            cutoff_rows.select("key", "bucket", shortfall.alias("missing")),
            "last_buckets",
        )
        ranked = ranked.drop("missing").join(cutoff_buckets, ["key", "bucket"])
    midpoint_within_target = F.col("before") + F.col("words") / 2 <= F.col("missing")
    rank_cutoff = F.coalesce(
        F.max(F.when(midpoint_within_target, F.col("rank"))),
        F.min("bucket") / RANK_BUCKETS[-1],
    )
    return (
        compute_running_totals(ranked, "bucket", "rank")
        .groupBy("key")
        .agg(rank_cutoff.alias("last_rank"))
    )
