"""Request paths and HTTP status code handling for the game service."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, replace, when

OK, THROTTLED, UNAVAILABLE = 200, 429, 503
DEFAULT_WAIT_SECONDS = 10

# Request paths of the game service, without host or API key.
LIST_PATHS = {"versions": "api/versions.json", "queues": "queues.json"}
CHAMPIONS_PATH = "cdn/%s/data/en_US/champion.json"
ITEMS_PATH = "cdn/%s/data/en_US/item.json"
ACCOUNT_PATH = "accounts/%s"
LISTING_PATH = "matches/by-puuid/%s/ids?start=%d&count=%d"
MATCH_PATH = "matches/%s"


def response_outcome() -> Column:
    """Classify a response as ``usable``, ``retry`` or ``failed`` based only on its status code."""
    status = col("status")
    return (
        when(status == OK, "usable")
        .when(status.isin(THROTTLED, UNAVAILABLE), "retry")
        .otherwise("failed")
    )


def retry_wait_seconds() -> Column:
    """Return the seconds to wait before retrying, or NULL if the response is not retryable."""
    status = col("status")
    throttled_wait = coalesce("retry_after", lit(DEFAULT_WAIT_SECONDS))
    return when(status == THROTTLED, throttled_wait).when(status == UNAVAILABLE, 0)


def clean_tagline(tagline: Column) -> Column:
    return replace(tagline, lit("#"), lit(""))


def account_path_key(gamename: Column, tagline: Column) -> Column:
    """Format an account for use in a request path. Only spaces in the name are URL-encoded."""
    return concat(
        replace(gamename, lit(" "), lit("%20")), lit("/"), clean_tagline(tagline)
    )
