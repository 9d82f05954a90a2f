"""Entry points for data quality checks on the landed responses and the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from matchlake.audits import batches, documents, requests, tables
from matchlake.plans.matches import compute_match_changes
from matchlake.plans.quarantine import (
    failed_responses,
    quarantine,
    reject_counts,
    rejected_documents,
)
from matchlake.queries.support import Source, open_job, open_tables
from matchlake.schemas import API_RESPONSES, CATALOG_RESPONSES, PARTICIPANTS
from matchlake.sources.changes import Changes
from matchlake.sources.documents import match_documents, validate_match_responses
from matchlake.sources.scratch import materialize, new_scratch_path
from matchlake.sources.warehouse import Warehouse


def triage_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every API and catalog response as usable, retryable or failed, and quarantine the failures."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    logs = {table: inputs[table] for table in (API_RESPONSES, CATALOG_RESPONSES)}
    warehouse.publish(
        "triage_responses",
        Changes(append=quarantine(warehouse, responses=failed_responses(logs))),
    )
    return requests.triage_responses(logs)


def check_match_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every fetched match document and quarantine those that are not accepted."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    entry_count = array_size("participants").alias("entries")
    validated_responses = validate_match_responses(inputs.responses())
    results = materialize(
        validated_responses.select("seq", "verdict", "matchid", entry_count, "body")
    )
    warehouse.publish(
        "check_match_documents",
        Changes(append=quarantine(warehouse, [rejected_documents(results)])),
    )
    return results.drop("body")


def check_catalog_entries(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Validate every entry of every landed catalog."""
    return documents.audit_catalog_entries(
        open_tables(spark, data_dir)[CATALOG_RESPONSES]
    )


def check_primary_keys(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List duplicate primary keys in the rows staged from the landed matches."""
    inputs = open_tables(spark, data_dir)
    return batches.find_duplicate_keys(match_documents(inputs.responses()), inputs)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List stored and landed foreign key values that have no parent row, and quarantine the orphan rows."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    rows = batches.union_stored_and_staged(
        match_documents(inputs.responses()), warehouse
    )
    missing_keys = materialize(batches.find_missing_parent_keys(rows))
    orphans = batches.find_orphan_rows(rows, missing_keys)
    warehouse.publish(
        "check_foreign_keys", Changes(append=quarantine(warehouse, rows=orphans))
    )
    return missing_keys


def check_column_widths(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the landed match values that exceed their column width."""
    return batches.find_overlong_values(
        match_documents(open_tables(spark, data_dir).responses())
    )


def load_rejects(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Dry-run a load of all landed matches and count the records it would quarantine, by table and reason."""
    inputs = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "trial"), seed=inputs)
    return reject_counts(
        compute_match_changes(
            warehouse, validate_match_responses(inputs.responses())
        ).append
    )


def stored_value_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the stored values that differ from the landed matches, and whether a load would update them."""
    inputs = open_tables(spark, data_dir)
    return batches.stored_value_changes(match_documents(inputs.responses()), inputs)


def document_key_drift(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Profile schema drift by counting the JSON keys of participant objects per patch."""
    return documents.document_key_drift(open_tables(spark, data_dir).responses())


def item_version_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the items that each catalog version added, removed or changed."""
    return documents.item_version_changes(
        open_tables(spark, data_dir)[CATALOG_RESPONSES]
    )


def preview_tables(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return ten rows from each stored table."""
    return tables.preview_tables(open_tables(spark, data_dir))


def request_retries(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize the retry history of each request."""
    return requests.request_retries(open_tables(spark, data_dir)[API_RESPONSES])


def redundant_fetches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count redundant fetches of matches that were already available."""
    inputs = open_tables(spark, data_dir)
    return requests.redundant_fetches(inputs.responses(), inputs[PARTICIPANTS])


def ingest_lag(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report daily ingestion lag: the age of matches when they first land."""
    return requests.ingest_lag(
        match_documents(open_tables(spark, data_dir).responses())
    )
