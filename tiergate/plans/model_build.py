"""Define the user, review and transaction models and build them in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import ACCOUNTS, Entity
from tiergate.models import users
from tiergate.models.usd_revenue import (
    convert_to_usd,
    daily_usd_revenue,
    update_daily_usd_revenue,
)
from tiergate.operators.current import get_latest_records
from tiergate.operators.reshape import union_all
from tiergate.quality.checks import Check
from tiergate.quality.suite import Report, run_checks, skip_checks
from tiergate.session import run_concurrently
from tiergate.sources.literals import literal_frame
from tiergate.sources.warehouse import Warehouse

DAILY_MART = "daily_revenue_enriched"
GOLD_MODELS = (DAILY_MART, "user_activity")
LAYER_STAGES = ("silver", "intermediate", "gold")
CROSS_STAGE = "singular"


@dataclass(frozen=True)
class Model:
    """A model definition: its table name, build function and input tables in argument order.

    `also_needs` lists models that it does not read but whose logic it duplicates: if their checks fail,
    its output is invalid too. `update` refreshes the stored table incrementally.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    also_needs: tuple[str, ...] = ()
    update: Callable[..., DataFrame] | None = None


def _staging(entity: Entity) -> Model:
    return Model(
        entity.clean_table,
        lambda raw_df: get_latest_records(raw_df, entity),
        (entity.raw_table,),
    )


def _compute_review_scores(stg_reviews: DataFrame, stg_users: DataFrame) -> DataFrame:
    return users.compute_user_scores(
        users.assign_review_weights(stg_reviews), stg_users
    )


# Staging, intermediate and gold. A model depends only on sources and models in earlier layers.
LAYERS = (
    [_staging(entity) for entity in ACCOUNTS],
    [
        Model("user_sessions", users.sessions, ("stg_transactions",)),
        Model("review_scores", _compute_review_scores, ("stg_reviews", "stg_users")),
        Model("fx_normalized", convert_to_usd, ("stg_transactions", "fx_rates")),
    ],
    [
        Model(
            DAILY_MART,
            daily_usd_revenue,
            ("fx_normalized", "review_scores"),
            update=update_daily_usd_revenue,
        ),
        Model(
            "user_activity",
            users.activity,
            ("stg_users", "stg_transactions", "fx_rates"),
            also_needs=("user_sessions", "fx_normalized"),
        ),
    ],
)
MODEL_NAMES = [model.name for layer in LAYERS for model in layer]


@dataclass(frozen=True)
class BuildResult:
    """Build output: source and model tables keyed by name, each model's status, and the check results."""

    tables: dict[str, DataFrame]
    statuses: dict[str, str]
    report: Report

    def summary(self) -> DataFrame:
        """Return each model's status (ok, failed or skipped), with row and failed check counts if it was built."""
        spark = next(iter(self.tables.values())).sparkSession
        failed_tables = [result.table_name for result in self.report.failed]
        status_df = literal_frame(
            spark,
            [
                (name, s, None if s == "skipped" else failed_tables.count(name))
                for name, s in self.statuses.items()
            ],
            "model string, status string, failed_checks bigint",
        )
        row_count_dfs = [
            self.tables[name].agg(
                F.lit(name).alias("model"), F.count("*").alias("row_count")
            )
            for name, status in self.statuses.items()
            if status != "skipped"
        ]
        agg_exprs = [
            F.max(name).alias(name) for name in ("status", "row_count", "failed_checks")
        ]
        return union_all([status_df, *row_count_dfs]).groupBy("model").agg(*agg_exprs)


def select_model_checks(checks: Sequence[Check]) -> list[Check]:
    """Return the checks to run as each model is built, excluding cross-stage checks."""
    return [check for check in checks if check.stage != CROSS_STAGE]


def get_downstream_models(stage: str | None) -> list[str]:
    """Return the names of models in layers downstream of `stage`, which its checks do not need."""
    downstream_layers = (
        LAYERS[LAYER_STAGES.index(stage) + 1 :] if stage in LAYER_STAGES else ()
    )
    return [model.name for layer in downstream_layers for model in layer]


def build_models(
    sources: dict[str, DataFrame],
    warehouse: Warehouse,
    checks: Sequence[Check] = (),
    leave_out: Collection[str] = (),
    lookback_days: int | None = None,
) -> BuildResult:
    """Materialize models layer by layer, running each model's `checks` before building its dependents.

    Models downstream of a failed or excluded model are skipped and keep their existing tables.
    Independent branches continue. With `lookback_days`, incremental models are updated, not rebuilt.
    """
    spark, tables, statuses, report = warehouse.spark, dict(sources), {}, Report()

    def materialize(model: Model) -> DataFrame:
        table = warehouse.table(model.name)
        inputs = [tables[name] for name in model.inputs]
        if model.update and lookback_days is not None:
            return model.update(table, *inputs, lookback_days)
        return table.replace(model.build(*inputs))

    def is_ready(model: Model) -> bool:
        upstream_statuses = [
            statuses[name]
            for name in model.inputs + model.also_needs
            if name not in sources
        ]
        return model.name not in leave_out and all(
            status == "ok" for status in upstream_statuses
        )

    for layer in LAYERS:
        ready = list(filter(is_ready, layer))
        built_tables = dict(
            zip(
                [model.name for model in ready],
                run_concurrently(spark, materialize, ready),
            )
        )
        tables |= built_tables
        report += run_checks(
            spark, [check for check in checks if check.table in built_tables], tables
        )
        statuses |= {
            model.name: "ok" if model.name in built_tables else "skipped"
            for model in layer
        }
        statuses |= {result.table_name: "failed" for result in report.failed}
    skipped_checks = [
        check for check in checks if statuses.get(check.table) == "skipped"
    ]
    return BuildResult(
        tables,
        statuses,
        report + skip_checks(skipped_checks, "the model was not built"),
    )
