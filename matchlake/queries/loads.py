"""Entry points that run a load job and return the resulting rows or a summary."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from matchlake.audits.tables import profile_columns
from matchlake.operators.joins import flag_key_exists
from matchlake.operators.short_ids import IdEncoder
from matchlake.plans import (
    catalogs,
    crawl,
    daily,
    dashboard,
    export,
    maintenance,
    matches,
    replay,
    single_table,
)
from matchlake.queries.support import AS_OF_DATE, open_job
from matchlake.schemas import (
    CATALOG_RESPONSES,
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    PLAYERS,
    ROSTER,
)
from matchlake.sources import match_files
from matchlake.sources.changes import Changes
from matchlake.sources.database import EmbeddedDatabase, SqlDatabase
from matchlake.sources.database_file import DatabaseFile
from matchlake.sources.documents import ACCEPTED, match_documents
from matchlake.sources.scratch import materialize, new_scratch_path
from matchlake.sources.tables import Tables

_LOADED_COLUMNS = [name for name in PARTICIPANTS.columns if name != "queueid"]


def _with_game_counts(players: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """Add each player's total ``games`` after a load and the number of ``new_games`` it added."""
    counts = (
        after[PARTICIPANTS]
        .selectExpr("puuid", "1 AS games", "1 AS new_games")
        .unionByName(
            before[PARTICIPANTS].selectExpr("puuid", "0 AS games", "-1 AS new_games")
        )
        .groupBy("puuid")
        .agg(F.sum("games").alias("games"), F.sum("new_games").alias("new_games"))
    )
    return players.join(counts, "puuid", "left").fillna({"games": 0, "new_games": 0})


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Refresh the catalogs, backfill the roster and refresh 50 stale players; report each table's growth."""
    return daily.daily_run(
        spark, data_dir, output_dir or new_scratch_path(spark, "output"), today
    )


def refresh_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current catalogs; return every row of the five catalog tables with its merge action."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return catalogs.refresh_catalogs(warehouse, inputs[CATALOG_RESPONSES])


def ingest_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all landed matches; return every stored participant with their player, match and item count."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    changes = matches.ingest_matches(warehouse, inputs.responses())
    new_participants = changes.append[PARTICIPANTS].select(
        "participantid", lit(True).alias("is_new")
    )
    item_counts = (
        warehouse[PARTICIPANT_ITEMS]
        .groupBy("participantid")
        .agg(count("*").alias("item_rows"))
    )
    id_encoder = IdEncoder(warehouse[PARTICIPANTS])
    return (
        warehouse[PARTICIPANTS]
        .drop("queueid")
        .join(item_counts, "participantid", "left")
        .join(new_participants, "participantid", "left")
        .transform(id_encoder.shorten)
        .join(warehouse[MATCHES], "matchid", "left")
        .transform(id_encoder.restore, warehouse[PLAYERS])
        .fillna({"item_rows": 0, "is_new": False})
        .select(
            *("participantid", "puuid", "gamename", "tagline", *MATCHES.columns),
            *("championid", "participant_role", "kills", "win", "item_rows", "is_new"),
        )
    )


def backfill_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Backfill the roster's match history and mark its players as tracked; return all players with game counts."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    before = {PARTICIPANTS: warehouse[PARTICIPANTS]}
    crawl.backfill_roster(warehouse, inputs.responses(), inputs[ROSTER], today)
    return _with_game_counts(warehouse[PLAYERS], before, warehouse)


def refresh_stale_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Load the recent matches of 50 stale players; return all players with a ``picked`` flag and new game count."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    before = {PARTICIPANTS: warehouse[PARTICIPANTS]}
    selected_players = crawl.refresh_stale_players(warehouse, inputs.responses(), today)
    return _with_game_counts(
        flag_key_exists(warehouse[PLAYERS], selected_players, ["puuid"], "picked"),
        before,
        warehouse,
    ).drop("games")


def expand_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Crawl until no player is stale; return the refreshed players with their round, unseen matches and total games."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    refreshed_players = crawl.expand_frontier(warehouse, inputs.responses(), today)
    game_counts = (
        warehouse[PARTICIPANTS].groupBy("puuid").agg(count("*").alias("games"))
    )
    players_with_counts = refreshed_players.join(game_counts, "puuid", "left").fillna(
        {"games": 0}
    )
    return players_with_counts.selectExpr(
        "puuid", "wave AS round_no", "unseen", "games"
    )


def rebuild_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine tables from the response logs; return a profile of every column written."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    maintenance.rebuild_tables(warehouse, inputs.responses(), inputs[CATALOG_RESPONSES])
    return profile_columns(warehouse)


def repair_partial_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the matches that an interrupted load left without participants or items."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return maintenance.repair_partial_loads(warehouse, inputs.responses())


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the quarantined participants and items that now pass validation; return each row's outcome."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return replay.replay_quarantine(warehouse)


def fill_participant_queues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill each participant's ``queueid`` from their match; return each row's outcome."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return maintenance.fill_participant_queues(warehouse).select(
        "participantid", "queueid", "outcome"
    )


def upsert_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert player names from the landed matches; return every player with its merge action."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return single_table.upsert_players(warehouse, match_documents(inputs.responses()))


def upsert_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed match headers; return every match with its merge action."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return single_table.upsert_matches(warehouse, match_documents(inputs.responses()))


def append_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed participants as one batch; return the appended rows."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    appended = single_table.append_participants(
        warehouse, match_documents(inputs.responses())
    )
    return appended.select(*_LOADED_COLUMNS, "seq")


def append_participants_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed participants as one batch per day; return the appended rows."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    appended = single_table.append_participants_daily(
        warehouse, match_documents(inputs.responses())
    )
    return appended.select(*_LOADED_COLUMNS, "batch_day", "seq")


def append_participant_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed items whose slot is not stored yet; return the appended rows."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return single_table.append_participant_items(
        warehouse, match_documents(inputs.responses())
    )


def read_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the match bodies as JSON files and read them back as one batch; count the documents per match."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    run = warehouse.begin("read_match_files")
    archive_dir = warehouse.fresh_folder(run, "match_files")
    match_files.write_match_files(inputs.responses(), archive_dir)
    documents = materialize(match_files.read_match_files(spark, archive_dir))
    malformed = documents.filter(col("verdict") != ACCEPTED).select(
        "day", "verdict", "body"
    )
    warehouse.finish(run, Changes(replace={"rejected_files": malformed}))
    return match_files.summarize_archive(documents)


def export_sql_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Export the nine tables to ``jdbc_url``, or to an embedded database in the output directory; return row counts."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    if jdbc_url:
        return export.export_sql_database(warehouse, SqlDatabase(spark, jdbc_url))
    if not spark.sparkContext._jsc.isLocal():
        return export.export_sql_database(
            warehouse, DatabaseFile(spark, f"{warehouse.path}/database.sqlite")
        )
    with EmbeddedDatabase(spark, f"{warehouse.path}/database") as database:
        return export.export_sql_database(warehouse, database)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard datasets; return the KPIs for every combination of month, queue and role."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return dashboard.refresh_dashboard(warehouse)
