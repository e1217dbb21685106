"""Maintenance queries: each saves tables from the ratings, updates them and reads them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs import maintenance, saved_model
from cowatch.operators.pairs import MOVIE_PAIR
from cowatch.plans.workspace import scratch_path
from cowatch.queries.dataset import Dataset
from cowatch.sources.store import TableStore


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the current ratings table and return the result."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, scratch_path(spark, "ratings"))
    maintenance.save_ratings(spark, dataset.path("ratings"), store.path)
    maintenance.merge_feed(spark, dataset.path("rating_feed"), store.path)
    return store.read(maintenance.CURRENT_RATINGS)


def update_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved matrix cell before and after an incremental update from the feed."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, scratch_path(spark, "matrix"))
    maintenance.save_matrix(spark, dataset.path("ratings"), store.path)
    before = store.read(maintenance.MATRIX)
    maintenance.update_matrix(spark, dataset.path("rating_feed"), store.path)
    return _join_before_after(before, store.read(maintenance.MATRIX))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the saved matrix and return the cells that changed."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, scratch_path(spark, "matrix"))
    maintenance.save_matrix(spark, dataset.path("ratings"), store.path)
    before = store.read(maintenance.MATRIX)
    maintenance.erase_accounts(spark, dataset.path("closed_accounts"), store.path)
    cells = _join_before_after(before, store.read(maintenance.MATRIX))
    return cells.filter(F.col("n_before") != F.col("n_after"))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published top-five lists with the feed's ratings and return the changes."""
    dataset = Dataset(spark, data_dir)
    store_path = scratch_path(spark, "lists")
    ratings_path = dataset.path("ratings")
    feed_path = dataset.path("rating_feed")
    maintenance.publish_lists(spark, ratings_path, store_path)
    return maintenance.refresh_lists(spark, ratings_path, feed_path, store_path)


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five from a saved matrix after account erasure, then a feed update."""
    dataset = Dataset(spark, data_dir)
    model_path = scratch_path(spark, "matrix")
    output_path = scratch_path(spark, "lists")
    maintenance.save_matrix(spark, dataset.path("ratings"), model_path)
    maintenance.erase_accounts(spark, dataset.path("closed_accounts"), model_path)
    maintenance.update_matrix(spark, dataset.path("rating_feed"), model_path)
    saved_model.recommend_from_model(
        spark, model_path, model_path, dataset.text_folder("title_lines"), output_path
    )
    return spark.read.parquet(output_path)


def _join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.withColumnRenamed("n", "n_before")
        .join(after.withColumnRenamed("n", "n_after"), MOVIE_PAIR, "full")
        .fillna(0)
    )
