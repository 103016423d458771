"""Helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.jobs.deploy import attach_star
from supplymart.operators.sizing import spread
from supplymart.risk.model import RiskModel, load_model
from supplymart.sources.dataset import Dataset
from supplymart.sources.scratch import new_folder
from supplymart.sources.star import StarSchema
from supplymart.sources.warehouse import Warehouse


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return Dataset(spark, data_dir).read(table_name)


def read_dispatch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw dispatch feed, partitioned across all cores to parallelise cleaning."""
    return spread(read(spark, data_dir, "dispatch_lines"), "src_seq")


def split_history_and_latest_drop(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into its earlier drops and its latest drop."""
    feed = read(spark, data_dir, table_name)
    is_latest_drop = F.col("drop_date") == feed.agg(F.max("drop_date")).first()[0]
    return feed.filter(~is_latest_drop), feed.filter(is_latest_drop)


def read_stored_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the stored mart's fact and dimension tables."""
    return Dataset(spark, data_dir).star()


def load_stored_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Load the stored forest model and its encoders."""
    dataset = Dataset(spark, data_dir)
    return load_model(spark, dataset.path("risk_trees"), dataset.path("risk_rates"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, new_folder(spark, "warehouse"))


def create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the stored mart."""
    warehouse = create_empty_warehouse(spark)
    attach_star(warehouse, Dataset(spark, data_dir))
    return warehouse
