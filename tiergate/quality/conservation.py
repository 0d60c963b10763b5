"""Cross-layer reconciliation: verify that row counts and amounts are preserved or accounted for."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import PAYABLE_STATUSES, PAYMENTS, TRANSACTIONS, Entity
from tiergate.functions.id_sets import bitmap_agg, word
from tiergate.functions.money import MONEY_TYPE, ONE_CENT, TOTAL_TYPE, coalesce_zero
from tiergate.models.revenue import aggregate_payments_by_order
from tiergate.models.usd_revenue import convert_to_usd
from tiergate.operators.current import deduplicate_by_key, typed_column, cast_raw_rows
from tiergate.operators.reshape import union_all, with_placeholders

BRIDGE_BUCKETS = ("superseded", "no_order_id", "orphan", "undated", "reported")


def check_revenue_conservation(
    transactions_raw: DataFrame,
    rates: DataFrame,
    mart: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return one row comparing the USD total of all raw transactions with the mart's `gross_revenue`.

    The raw side intentionally keeps duplicates and old versions, so a duplicate load fails this check.
    """
    usd_transactions = convert_to_usd(
        cast_raw_rows(transactions_raw, TRANSACTIONS), rates
    )
    amounts = union_all(
        [usd_transactions.select("amount_usd"), mart.select("gross_revenue")]
    )
    totals = amounts.agg(
        F.sum("amount_usd").alias("raw"), F.sum("gross_revenue").alias("mart")
    )
    # Leave one digit of precision free so the subtraction keeps all eight decimal places.
    difference = F.col("raw").cast("decimal(37,8)") - F.col("mart").cast(
        "decimal(37,8)"
    )
    return totals.select(
        F.col("raw").cast("decimal(38,8)").alias("bronze_total"),
        F.col("mart").cast("decimal(38,8)").alias("gold_total"),
        difference.alias("difference"),
        F.coalesce(F.abs(difference) > tolerance, F.lit(False)).alias("failed"),
    )


def check_row_conservation(
    raw: Mapping[Entity, DataFrame], clean: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compare each cleaned table's row count with the number of distinct non-null ids in its raw table."""
    raw_ids = union_all(
        df.select(F.lit(entity.raw_table), typed_column(df, entity, entity.key)).toDF(
            "table_name", "id"
        )
        for entity, df in raw.items()
    )
    id_bitmaps = raw_ids.groupBy("table_name", word("id")).agg(
        F.count("*").alias("rows"), bitmap_agg("id").alias("ids")
    )
    clean_counts = [
        clean[entity]
        .agg(F.count("*").alias("size"))
        .withColumn("table_name", F.lit(entity.raw_table))
        for entity in raw
    ]
    return (
        union_all([id_bitmaps, *clean_counts])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.sum(F.when(F.isnull("word"), F.col("rows"))).alias("null_id_rows"),
            F.sum(F.bit_count("ids")).alias("distinct_ids"),
            F.max("size").alias("clean_rows"),
        )
        .fillna(0)
        .withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))
        .withColumn("conserved", F.col("clean_rows") == F.col("distinct_ids"))
    )


def build_payment_bridge(bronze_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile raw payments to the revenue mart by splitting all rows and amounts into `BRIDGE_BUCKETS`."""
    payment_versions = cast_raw_rows(bronze_payments, PAYMENTS)
    latest_payments = deduplicate_by_key(
        payment_versions, PAYMENTS.key, copies=F.count("*"), loaded=F.sum("paid_amount")
    )
    order_totals = latest_payments.groupBy("order_id").agg(
        F.count("*").alias("row_count"),
        coalesce_zero(F.sum("paid_amount"), TOTAL_TYPE).alias("amount"),
        F.sum("copies").alias("copies"),
        coalesce_zero(F.sum("loaded"), TOTAL_TYPE).alias("loaded"),
    )
    date_flags = orders.select("order_id", F.col("order_ts").isNotNull().alias("dated"))
    bucket = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("dated").isNull(), "orphan")
        .when(F.col("dated"), "reported")
        .otherwise("undated")
    )
    retained = F.struct(bucket.alias("bucket"), "row_count", "amount")
    superseded = F.struct(
        F.lit("superseded").alias("bucket"),
        (F.col("copies") - F.col("row_count")).alias("row_count"),
        (F.col("loaded") - F.col("amount")).cast(TOTAL_TYPE).alias("amount"),
    )
    bridge_rows = order_totals.join(date_flags, "order_id", "left").select(
        F.inline(F.array(retained, superseded))
    )
    return (
        with_placeholders(bridge_rows, "bucket", BRIDGE_BUCKETS)
        .groupBy("bucket")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce_zero(F.sum("amount"), TOTAL_TYPE).alias("amount"),
        )
        .fillna(0, ["row_count"])
    )


def compute_amounts_due(orders: DataFrame) -> DataFrame:
    """Return the `payable` flag and `expected_amount` for each order with a non-null id."""
    is_payable = F.coalesce(F.col("status").isin(*PAYABLE_STATUSES), F.lit(False))
    expected_amount = F.when(is_payable, F.col("amount")).otherwise(
        F.lit(0).cast(MONEY_TYPE)
    )
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        is_payable.alias("payable"),
        expected_amount.alias("expected_amount"),
    )


def find_payment_issues(
    orders: DataFrame, payments: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return orders that are unpaid, overpaid, underpaid, unexpectedly paid, or have an unknown amount due."""
    has_payments = F.col("payments") > 0
    overpayment = F.col("paid_total") - F.col("expected_amount")
    issue = (
        F.when(~F.col("payable") & has_payments, "unexpected")
        .when(F.col("payable") & ~has_payments, "unpaid")
        .when(F.col("expected_amount").isNull(), "unknown_amount")
        .when(overpayment > tolerance, "overpaid")
        .when(overpayment < -tolerance, "underpaid")
    )
    return (
        compute_amounts_due(orders)
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .fillna(0, ["payments"])
        .withColumn("paid_total", coalesce_zero(F.col("paid"), TOTAL_TYPE))
        .select(
            "order_id",
            "expected_amount",
            "payments",
            "paid_total",
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )
