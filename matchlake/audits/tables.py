"""Preview and profile the stored tables after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from matchlake.functions.measures import total
from matchlake.operators.constraints import row_json
from matchlake.operators.merge import union_all
from matchlake.schemas import STORED_TABLES, Table
from matchlake.sources.changes import Changes
from matchlake.sources.tables import Tables

PREVIEW_ROWS = 10


def _read_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a file-backed table.

    Inside a larger query a plain limit would open every file, so first prune to the files that hold the first rows.
    """
    if len(df.inputFiles()) > num_rows:
        file_path = col("_metadata.file_path")
        df = df.filter(
            file_path.isin(
                [row.file_path for row in df.select(file_path).take(num_rows)]
            )
        )
    return df.limit(num_rows)


def preview_tables(tables: Tables, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of each stored table as JSON."""
    return union_all(
        _read_first_rows(tables[table], num_rows)
        .agg(sort_array(collect_list(row_json(table))).alias("shown"))
        .select(
            lit(table.name).alias("table_name"),
            posexplode("shown").alias("row_no", "row_json"),
        )
        .withColumn("row_no", col("row_no") + 1)
        for table in STORED_TABLES
    )


def _build_row_events(
    table: Table, before_df: DataFrame, changes: Changes
) -> DataFrame:
    """Emit one ``event`` per existing, inserted and updated row, plus a placeholder for the table itself."""
    dfs_by_event = {
        "table": before_df.sparkSession.range(1, numPartitions=1),
        "before": before_df,
    }
    if table in changes.append:
        dfs_by_event["inserted"] = changes.append[table]
    if table in changes.update:
        old_df = before_df.select(*table.key, struct(*table.columns).alias("old"))
        new_df = changes.update[table].select(
            *table.key, struct(*table.columns).alias("new")
        )
        dfs_by_event["updated"] = old_df.join(new_df, list(table.key)).filter(
            "NOT old <=> new"
        )
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", f"'{event}' AS event")
        for event, df in dfs_by_event.items()
    )


def compute_table_growth(tables_before: Tables, changes: Changes) -> DataFrame:
    """Count the existing, inserted and updated rows of each changed stored table, excluding no-op updates."""
    before_count, inserted_count, updated_count = (
        count_if(col("event") == event) for event in ("before", "inserted", "updated")
    )
    return (
        union_all(
            _build_row_events(table, tables_before[table], changes)
            for table in STORED_TABLES
            if table in changes.tables
        )
        .groupBy("table_name")
        .agg(
            before_count.alias("rows_before"),
            inserted_count.alias("rows_inserted"),
            updated_count.alias("rows_updated"),
            (before_count + inserted_count).alias("rows_after"),
        )
    )


def _unpivot_values(table: Table, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, cast to string, plus a zero-weight row per column so empty tables still appear."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but have different string representations.
    string_columns = {
        field.name: (
            col(field.name) + 0.0 if field.type == "double" else col(field.name)
        ).cast("string")
        for field in table.fields
    }
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    return (
        df.withColumns({**string_columns, "weight": lit(1)})
        .unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot(
            [lit(table.name).alias("table_name"), "weight"],
            table.columns,
            "column_name",
            "value",
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """The number of rows, nulls and distinct values of every column of the stored tables."""
    return (
        union_all(_unpivot_values(table, tables[table]) for table in STORED_TABLES)
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("uses"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("uses").alias("row_count"),
            total(when(col("value").isNull(), col("uses"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
