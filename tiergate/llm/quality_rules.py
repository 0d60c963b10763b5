"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is shrunk toward the corpus rate using a beta prior fitted to the between-host variance,
so a small host is not rejected because of a few bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.rows import checkpoint
from tiergate.llm.text import WORD, let, null_to_empty, index_range, window_at, words

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_DOCUMENTS = 2.0
MAX_PRIOR_DOCUMENTS = 10_000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 50
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the metric columns that is true when the rule is violated."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words") > self.max_repeat_pct * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_pct * word_chars,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_pct * F.col("n_lines"),
            "long_words": word_chars > self.max_mean_word_length * n_words,
        }


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `failed_rules`, host evaluation and `kept` flag.

    A document is kept if it passes every rule and its host is not rejected. `base_failed` flags
    documents that are too short or repetitive. `host` names a column of hostnames or URLs.

    Null text has no words and therefore fails. A null host is never rejected. Duplicate rows each count.
    """
    rule_results = checkpoint(
        _apply_rules(docs, F.col("doc_id"), host, rules), "measures"
    )
    host_results = evaluate_hosts(rule_results, rules.max_host_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = rule_results.join(host_results, "host", "left").fillna(
        {"host_rejected": False}
    )
    is_kept = (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    return joined.select(
        *rule_results.columns,
        "host_failure_rate",
        "host_rejected",
        is_kept.alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `judge_documents` marks as kept, preserving all columns.

    Passing rows are checkpointed before hosts are evaluated, so text metrics are computed only once.
    """
    passes_rules = F.size("failed_rules") == 0
    with_metrics = _apply_rules(docs, F.struct("*").alias("row"), host, rules)
    rule_results = checkpoint(
        with_metrics.select(
            "host", "failed_rules", F.when(passes_rules, F.col("row")).alias("row")
        ),
        "passed",
    )
    rejected_hosts = (
        evaluate_hosts(rule_results, rules.max_host_failure_rate)
        .where("host_rejected")
        .select("host")
    )
    return (
        rule_results.where(passes_rules)
        .join(checkpoint(rejected_hosts, "rejected"), "host", "left_anti")
        .select("row.*")
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `failed_rules` by non-null `host` into counts, a smoothed failure rate and a rejection flag."""
    host_counts = (
        rule_results.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    host_stats = checkpoint(host_counts, "hosts")
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    smoothed_rate = (F.col("host_failures") + prior_mean * prior_weight) / (
        F.col("host_documents") + prior_weight
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > max_failure_rate,
        }
    )


def extract_domain(host: Column | str) -> Column:
    """Extract the lowercase hostname from a URL, without `www.`. Other values are returned unchanged."""
    hostname = F.lower(
        F.regexp_extract(
            host, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
        )
    )
    return F.coalesce(F.nullif(hostname, F.lit("")), host)


def _apply_rules(
    docs: DataFrame, passthrough: Column, host: str, rules: QualityThresholds
) -> DataFrame:
    """Return each row's `passthrough` column, `host`, quality metrics, `base_failed` and `failed_rules`."""
    violations = rules.broken()
    with_metrics = docs.select(
        passthrough,
        extract_domain(host).alias("host"),
        F.inline(F.array(_compute_metrics(null_to_empty("text")))),
    )
    return with_metrics.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repetitive"],
            "failed_rules": F.array_compact(
                F.array(
                    *[F.when(violated, name) for name, violated in violations.items()]
                )
            ),
        }
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda all_words: let(
            nonblank_lines, lambda lines: build_metrics(all_words, lines)
        ),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    A cheap hash check rules out most texts. For the rest, the n-grams are sorted to find exact duplicates.
    """
    starts = index_range(F.size(all_words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *window_at(all_words, start, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        span_lengths = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(
        starts, lambda start: F.xxhash64(*window_at(all_words, start, REPEAT_WINDOW))
    )
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact_count
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) by the method of moments (Kleinman, JASA 1973)."""
    size = F.col("host_documents").cast("double")
    failures = F.col("host_failures").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
        return mean, MAX_PRIOR_DOCUMENTS
    chi_squared = (weighted_sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_DOCUMENTS
    return mean, min(max(weight, MIN_PRIOR_DOCUMENTS), MAX_PRIOR_DOCUMENTS)
