"""The Parquet input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

ARCHIVED_FILES = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_on date",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, kind string, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "list_requests": "request_id bigint, user_id bigint, list_size int, requested_at timestamp_ntz",
    "closed_accounts": "user_id bigint, closed_on date",
    "rating_lines": ARCHIVED_FILES,
    "rating_blocks": ARCHIVED_FILES,
    "history_lines": ARCHIVED_FILES,
    "title_lines": "line_no bigint, line string",
}


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)
