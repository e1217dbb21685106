"""Helpers for comparing query results with reference SQL and building small test inputs."""

import importlib
import importlib.util
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cowatch.queries.dataset_sql import AUDIENCES, EVENTS, VALID_RATINGS
from cowatch.sources.tables import SCHEMAS


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def connect_duckdb(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with views over the dataset tables and the named Spark results."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    for name, frame in results.items():
        connection.register(name, frame.toArrow())
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL, tolerating summation-order error in doubles."""
    connection = connect_duckdb(data_dir, actual=result_df)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema
    doubles_last = sorted(expected_schema, key=lambda column: column[1] == "DOUBLE")
    order_by = ", ".join(f'"{name}"' for name, _ in doubles_last)
    actual, expected = (
        connection.sql(f"FROM {table} ORDER BY {order_by}").to_arrow_table()
        for table in ("actual", "expected")
    )
    assert actual.num_rows == expected.num_rows
    for name, data_type in expected_schema:
        if data_type == "DOUBLE":
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_valid_recommendations(
    db: duckdb.DuckDBPyConnection, seen_table: str = "used"
) -> None:
    """Assert that ``lists`` has at most five distinct unseen movies per user, ranked by score."""
    violations = db.sql(f"""WITH {VALID_RATINGS}
        SELECT user_id FROM lists SEMI JOIN {seen_table} USING (user_id, movie_id)
        UNION ALL
        SELECT user_id FROM lists GROUP BY 1
        HAVING count(*) > 5 OR count(DISTINCT movie_id) < count(*) OR NOT bool_and(isfinite(score))
            OR list(rank ORDER BY score DESC, rank) <> range(1, count(*) + 1)""")
    assert violations.fetchall() == []


def build_popularity_baseline_sql(seen_table: str = "used") -> str:
    """Build a subquery that selects each user's five unseen movies with the most raters."""
    return f"""(WITH {VALID_RATINGS}, {AUDIENCES},
        chart AS (
            SELECT *, row_number() OVER (ORDER BY raters DESC, movie_id) AS place FROM audiences),
        people AS (SELECT user_id, count(*) AS size FROM {seen_table} GROUP BY 1)
        FROM (FROM people JOIN chart ON place <= size + 5)
            ANTI JOIN {seen_table} USING (user_id, movie_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 5)"""


def count_feed_hits(db: duckdb.DuckDBPyConnection, recommendations_sql: str) -> int:
    """Count the recommended movies that the user later rated in the feed."""
    hits = db.sql(
        f"WITH {EVENTS} FROM {recommendations_sql} SEMI JOIN rated USING (user_id, movie_id)"
    )
    return len(hits.fetchall())


def make_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_ratings_df(spark: SparkSession, values: list[tuple]) -> DataFrame:
    """Create a ratings DataFrame from (user_id, movie_id, rating) tuples."""
    return make_df(spark, "user_id bigint, movie_id bigint, rating double", values)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        frame.explain()
    return output.getvalue()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with the plans of all writes, checkpoints and other actions."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans.extend(
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def write_text(path: Path, lines: list[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_sorted_lines(output_dir: Path | str) -> list[str]:
    """Return the sorted lines of a Spark text output directory, without using Spark."""
    files = Path(output_dir).rglob("part-*")
    return sorted(
        line for f in files for line in f.read_text(encoding="utf-8").split("\n")[:-1]
    )
