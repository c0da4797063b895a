"""Built-in market basket queries on a data directory's ``staging_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.baskets import affinity
from tallymill.sources.tables import read_staging


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift, for cross-selling."""
    return affinity.find_product_pairs(_members(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return affinity.find_frequent_itemsets(_members(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return affinity.compute_product_pagerank(_members(spark, data_dir))


def near_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with nearly identical product sets, such as orders entered twice."""
    return affinity.find_similar_invoices(_members(spark, data_dir))


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.get_basket_items(read_staging(spark, data_dir))
