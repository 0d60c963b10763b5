"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree.

The tree follows Drain (He et al., ICWS 2017). Tokens containing a digit or `@` are masked, and each
line is assigned to a leaf by its token count and leading tokens. Drain then merges lines
sequentially, which is order-dependent. This implementation uses token frequencies within each leaf
instead: a line keeps the tokens that occur most often at their position, and the rest become wildcards.

The first pass only counts lines per leaf. Most leaves are too small to contain a recurring template,
so their lines are filtered out early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.rows import attach_by_row, checkpoint, row_key, row_sort_key
from tiergate.llm.text import let, null_to_empty, index_range
from tiergate.operators.narrowing import MAX_BROADCAST_KEYS

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<!\S)[^\s\d@]*+[\d@]\S*+"
_IRREGULAR_SPACE = r"\s{2,}|[\t\x0B\f\r]"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the threshold for treating a template as recurring.

    `similarity` is the minimum fraction of a line's tokens, excluding the leading ones, that must be constant.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.leading_tokens < 1
            or self.min_documents < 2
            or not 0 <= self.similarity <= 1
        ):
            raise InvalidRequest(
                f"{self} needs a leading token, two documents and a similarity from 0 to 1"
            )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    report: bool = True,
) -> DataFrame:
    """Remove lines that match a recurring template. Text is split on line feeds.

    With `keep_first`, each template is retained in the document with the smallest id (nulls last), so one
    copy of duplicated text remains. `report` adds `n_lines` and `dropped_lines` (zero-based line numbers).

    Blank lines are never dropped, and null text stays null. Each document counts once per template,
    regardless of duplicate rows or lines. A document that loses all its lines is kept with empty text.
    All other columns pass through.
    """
    lines = checkpoint(_filter_by_leaf_size(_parse(docs, tree), tree), "lines")
    variant_counts = (
        lines.where(F.col("masked").isNotNull())
        .groupBy("leaf", "line", "masked")
        .count()
    )
    templates = checkpoint(
        _assign_templates(checkpoint(variant_counts, "mixed_lines"), tree), "templates"
    )
    occurrences = lines.join(templates, ["leaf", "line"], "left").withColumn(
        "template", F.coalesce("template", "line")
    )
    template_stats = occurrences.groupBy("leaf", "template").agg(
        F.count_distinct("key").alias("n_documents"),
        F.min(row_sort_key(F.col("key")))["key"].alias("first"),
    )
    recurring = checkpoint(
        template_stats.where(F.col("n_documents") >= tree.min_documents), "recurring"
    )
    lines_to_drop = occurrences.join(recurring, ["leaf", "template"])
    if keep_first:
        lines_to_drop = lines_to_drop.where(F.col("key") != F.col("first"))
    drops_by_doc = lines_to_drop.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )
    return _remove_lines(docs, checkpoint(drops_by_doc, "dropped"), report)


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")


def _mask_variable_tokens(line: Column) -> Column:
    """Replace tokens containing a digit or `@` with a wildcard and normalize whitespace."""
    cleaned = F.regexp_replace(
        F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD), _IRREGULAR_SPACE, " "
    )
    return F.trim(
        F.when(line.rlike(r"[\d@\t\x0B\f\r]") | line.contains("  "), cleaned).otherwise(
            line
        )
    )


def _parse(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line: document `key`, line `number`, `masked` text, and `leaf` and `line` hashes."""
    keyed_docs = docs.select(row_key().alias("key"), "text")
    lines = keyed_docs.select(
        "key",
        F.posexplode(F.transform(_split_lines("text"), _mask_variable_tokens)).alias(
            "number", "line"
        ),
    )
    line = F.col("line")
    n_tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    leaf_hash = F.xxhash64(n_tokens, F.substring_index(line, " ", tree.leading_tokens))
    return lines.where(line != "").select(
        "key",
        "number",
        line.alias("masked"),
        leaf_hash.alias("leaf"),
        F.xxhash64(line).alias("line"),
    )


def _filter_by_leaf_size(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep lines in leaves large enough for a template to recur. `masked` is null if a leaf's lines are identical."""
    leaf_stats = lines.groupBy("leaf").agg(
        F.count("*").alias("size"), (F.min("line") < F.max("line")).alias("is_mixed")
    )
    large_leaves = checkpoint(
        leaf_stats.where(F.col("size") >= tree.min_documents).drop("size"), "leaves"
    )
    if large_leaves.count() <= MAX_BROADCAST_KEYS:
        large_leaves = F.broadcast(large_leaves)
    return (
        lines.join(large_leaves, "leaf")
        .withColumn("masked", F.when(F.col("is_mixed"), F.col("masked")))
        .drop("is_mixed")
    )


def _assign_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute each line's `template` hash, omitting lines whose constant tokens are too rare to recur.

    A line's constant tokens are its top-k by frequency, including ties, for the smallest k that meets `similarity`.
    """
    tokens = lines.select(
        "leaf",
        "line",
        "count",
        F.posexplode(F.split("masked", " ")).alias("at", "token"),
    )
    tokens = tokens.select(
        "leaf", "line", "count", F.xxhash64("leaf", "at", "token").alias("token")
    )
    token_counts = tokens.groupBy("token").agg(F.sum("count").alias("votes"))
    frequent_tokens = checkpoint(
        token_counts.where(F.col("votes") >= tree.min_documents), "token_votes"
    )
    ranked_tokens = (
        tokens.join(frequent_tokens, "token")
        .groupBy("leaf", "line")
        .agg(
            F.sort_array(F.collect_list(F.struct("votes", "token")), asc=False).alias(
                "ranked"
            )
        )
    )
    n_tokens = F.size(F.split("masked", " "))
    max_wildcards = F.floor(
        F.greatest(n_tokens - tree.leading_tokens, F.lit(0)) * (1 - tree.similarity)
        + 1e-9
    )
    required_counts = lines.select(
        "leaf", "line", (n_tokens - max_wildcards).cast("int").alias("n_constant")
    )
    min_frequency = F.get("ranked", F.col("n_constant") - 1)["votes"]
    constant_tokens = F.filter("ranked", lambda token: token["votes"] >= min_frequency)[
        "token"
    ]
    return (
        ranked_tokens.join(required_counts, ["leaf", "line"])
        .where(F.size("ranked") >= F.col("n_constant"))
        .select("leaf", "line", F.xxhash64(constant_tokens).alias("template"))
    )


def _remove_lines(docs: DataFrame, drops_by_doc: DataFrame, report: bool) -> DataFrame:
    joined, drops_col = attach_by_row(docs, drops_by_doc)
    drop_indices = F.col(drops_col)["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(index_range(F.size(lines)), drop_indices)
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    updates = {
        "text": F.when(drop_indices.isNull(), F.col("text")).otherwise(
            let(_split_lines("text"), join_remaining_lines)
        )
    }
    if report:
        updates["n_lines"] = F.size(_split_lines("text")).cast("long")
        updates["dropped_lines"] = F.coalesce(drop_indices, F.array())
    return joined.withColumns(updates).drop(drops_col)
