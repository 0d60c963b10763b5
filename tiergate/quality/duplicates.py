"""Detect duplicate accounts, which pass uniqueness checks because their ids differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.casts import normalize_text
from tiergate.operators.components import connected_components
from tiergate.operators.skew import with_group_sums, with_salt
from tiergate.sources.scratch import materialize


def cluster_accounts(
    accounts: DataFrame, key: str, match_cols: Sequence[str]
) -> DataFrame:
    """Return each account's `cluster_id` (the minimum id in its cluster) and `cluster_size`.

    Two accounts match if they are equal in any of `match_cols`, ignoring case and leading or trailing
    spaces. Clusters are the connected components of these matches.
    """
    keyed_accounts = materialize(
        accounts.where(F.col(key).isNotNull()).select(key, *match_cols), "accounts"
    )
    components = connected_components(
        _build_edges(keyed_accounts, key, match_cols)
    ).toDF(key, "component")
    clusters = keyed_accounts.join(components, key, "left").select(
        key, F.coalesce("component", key).alias("cluster_id")
    )
    return with_group_sums(clusters, ["cluster_id"], key, cluster_size=F.lit(1))


def _build_edges(accounts: DataFrame, key: str, match_cols: Sequence[str]) -> DataFrame:
    """Build a spanning tree over the accounts that share each value, instead of generating all pairs.

    Each account links to the minimum id in its salt bucket, which links to the minimum id for the
    value. Salting prevents a placeholder value shared by millions of accounts from overloading one task.
    """
    normalized = accounts.withColumns(
        {name: F.expr(normalize_text(name)) for name in match_cols}
    )
    match_values = normalized.unpivot(key, list(match_cols), "field", "value").where(
        F.col("value") != ""
    )
    bucket_min_id = F.min(key).over(Window.partitionBy("field", "value", "_salt"))
    bucket_edges = with_salt(match_values, key).withColumn("leader", bucket_min_id)
    cross_bucket_edges = bucket_edges.where(F.col(key) == F.col("leader")).withColumn(
        "leader", F.min(key).over(Window.partitionBy("field", "value"))
    )
    return bucket_edges.unionByName(cross_bucket_edges).select(key, "leader")
