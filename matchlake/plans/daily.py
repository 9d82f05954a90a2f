"""The scheduled daily job."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.audits.tables import compute_table_growth
from matchlake.plans.catalogs import merge_catalogs
from matchlake.plans.crawl import load_backfill, load_stale_players, plan_backfill
from matchlake.plans.quarantine import failed_responses, quarantine
from matchlake.schemas import (
    API_RESPONSES,
    CATALOG_RESPONSES,
    DAILY_GROWTH,
    ROSTER,
    STORED_TABLES,
)
from matchlake.session import run_concurrently
from matchlake.sources.changes import Changes, StagedTables
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Run, Warehouse


def _run_day(
    inputs: TableFolder, warehouse: Warehouse, run: Run, today: datetime.date
) -> None:
    staged = StagedTables(warehouse)
    responses = inputs.responses()
    response_logs = {
        table: inputs[table] for table in (API_RESPONSES, CATALOG_RESPONSES)
    }
    # The backfill plan does not depend on the catalogs, so the two can run concurrently.
    catalog_load, backfill_plan = run_concurrently(
        inputs.spark,
        [
            lambda: merge_catalogs(warehouse, response_logs[CATALOG_RESPONSES]),
            lambda: plan_backfill(warehouse, responses, inputs[ROSTER]),
        ],
    )
    staged.apply(catalog_load.changes)
    staged.apply(
        Changes(append=quarantine(warehouse, responses=failed_responses(response_logs)))
    )
    # No later step modifies the catalog tables, so they are written while the matches load.
    catalog_changes = catalog_load.changes.only(STORED_TABLES)

    def write_catalogs() -> DataFrame:
        warehouse.write_changes(run, catalog_changes)
        return materialize(compute_table_growth(warehouse, catalog_changes))

    def load_matches() -> Changes:
        load_backfill(staged, responses, backfill_plan, today)
        load_stale_players(staged, responses, today)
        return staged.changes

    catalog_growth, changes = run_concurrently(
        inputs.spark, [write_catalogs, load_matches]
    )
    pending_changes = changes.only(set(changes.tables) - set(catalog_changes.tables))
    growth = compute_table_growth(warehouse, pending_changes).union(catalog_growth)
    pending_changes.append[DAILY_GROWTH] = growth.withColumn("run_day", lit(today))
    warehouse.finish(run, pending_changes)


def daily_run(
    spark: SparkSession, input_dir: str, output_dir: str, today: datetime.date
) -> DataFrame:
    """Refresh the catalogs, backfill the roster and refresh stale players, each step building on the previous one.

    ``input_dir`` holds the two response logs, the roster, and the seed tables that are used until
    ``output_dir`` has its own. Each day is published atomically: an interrupted run restarts from scratch, and
    rerunning a completed day is a no-op. Returns the day's growth metrics for each stored table.
    """
    inputs = TableFolder(spark, input_dir)
    label = f"daily_run-{today}"
    warehouse = Warehouse(spark, output_dir, seed=inputs)
    if label not in warehouse.labels:
        _run_day(inputs, warehouse, warehouse.begin(label), today)
    return warehouse[DAILY_GROWTH].filter(col("run_day") == lit(today)).drop("run_day")
