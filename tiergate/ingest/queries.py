"""Named queries on delivered files.

The input folder stores its delivery in the `landing_lines` table. These queries unpack it to files
first, then run the same code path as for a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiergate.entities import ACCOUNTS, MARKETPLACE, ORDERS, Entity
from tiergate.ingest import bronze, manifest, schemas
from tiergate.ingest.export import Export
from tiergate.operators.reshape import union_all
from tiergate.session import run_concurrently
from tiergate.sources.dataset import Dataset
from tiergate.sources.scratch import scratch_folder, unique_name
from tiergate.sources.warehouse import Warehouse


def manifest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every marketplace entity was delivered and has rows, reporting all problems at once.

    In a pipeline run, `manifest.require_delivered` blocks the loads using the same rule.
    """
    return manifest.delivery_status(
        Dataset(spark, data_dir).delivery(MARKETPLACE), MARKETPLACE
    )


def vendor_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery with the vendor's manifest to find missing, unlisted and truncated files.

    In a pipeline run, `manifest.require_manifest_match` writes this report and blocks the loads on failure.
    """
    return manifest.compare_with_manifest(Dataset(spark, data_dir).delivery())


def landing_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's schema from all its lines to detect new fields and type drift."""
    entities = MARKETPLACE + ACCOUNTS
    return schemas.infer_fields(Dataset(spark, data_dir).delivery(entities), entities)


def bronze_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the marketplace folders into bronze exactly as received and return a per-file summary."""
    delivery = Dataset(spark, data_dir).delivery(MARKETPLACE)
    warehouse = Warehouse.at(spark, target)
    tables = run_concurrently(
        spark,
        lambda entity: bronze.load_bronze(delivery, entity, warehouse),
        MARKETPLACE,
    )
    return bronze.file_summary(dict(zip(MARKETPLACE, tables)))


def source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered users, reviews and transactions to copies of their raw tables.

    The `ingest` command does this for a single source in a real warehouse.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    delivery = dataset.delivery(ACCOUNTS)

    def ingest_entity(entity: Entity) -> DataFrame:
        warehouse.table(entity.raw_table).replace(dataset.raw(entity))
        load_ts = bronze.ingest_source(delivery, entity, warehouse)
        return bronze.load_summary(warehouse[entity.raw_table], entity, load_ts)

    return union_all(run_concurrently(spark, ingest_entity, ACCOUNTS))


def schema_enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered file to a fixed-schema table, or reject the entire file."""
    delivery = Dataset(spark, data_dir).delivery(MARKETPLACE)
    warehouse = Warehouse.scratch(spark)
    validation_results = schemas.append_conforming_files(
        delivery, MARKETPLACE, warehouse, unique_name("run")
    )
    return schemas.with_stored_rows(validation_results, MARKETPLACE, warehouse)


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned orders as JSON Lines, overwrite them with a second export, and read them back."""
    orders = Dataset(spark, data_dir).current(ORDERS)
    export = Export(spark, scratch_folder(spark, "export"))
    for _ in range(2):
        export.write(ORDERS, orders)
    return export.read(ORDERS)
