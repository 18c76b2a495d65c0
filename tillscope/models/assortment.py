"""Assortment analysis: store similarity and segmentation by family mix, and sales correlation between families."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
)

from tillscope.operators.clustering import k_means_segments
from tillscope.operators.correlation import pairwise_correlation
from tillscope.operators.neighbours import nearest_neighbours
from tillscope.plans.consolidation import STORE_DAY
from tillscope.plans.inputs import SERIES_KEYS, load_grouped_records, load_sales_records
from tillscope.sources.scratch import materialize

N_PEERS = 5
N_SEGMENTS = 5


def build_store_profiles(records: DataFrame) -> DataFrame:
    """Build a ``profile`` vector per store: each non-null family's share of positive sales, ordered by family name."""
    positive_sales = records.filter((col("sales") > 0) & col("family").isNotNull())
    totals = materialize(
        positive_sales.groupBy(*SERIES_KEYS).agg(F.sum("sales").alias("sales")),
        "series-totals",
    )
    # This unpartitioned window and the per-store list below are both bounded by the number of families.
    family_window = Window.orderBy("family")
    unbounded_window = family_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positions = (
        totals.select("family")
        .distinct()
        .withColumns(
            {
                "_slot": row_number().over(family_window),
                "_slots": count("*").over(unbounded_window),
            }
        )
    )
    sales_map = map_from_entries(collect_list(struct("_slot", "sales"))).alias("_sold")
    stores = (
        totals.join(positions, "family")
        .groupBy("store_nbr", "_slots")
        .agg(sales_map, F.sum("sales").alias("_all"))
    )
    shares = transform(
        sequence(lit(1), "_slots"),
        lambda pos: coalesce(col("_sold")[pos], lit(0.0)) / col("_all"),
    )
    return stores.select("store_nbr", shares.alias("profile"))


def store_day_baskets(records: DataFrame) -> DataFrame:
    """Aggregate non-null sales into a ``basket`` per store and date, with one total per non-null family."""
    return (
        records.dropna(subset=["family", "sales"])
        .groupBy("store_nbr", "date", "family")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("store_nbr", "date")
        .agg(collect_list(struct("family", "sales")).alias("basket"))
    )


def _load_store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_store_profiles(
        load_sales_records(spark, data_dir, *SERIES_KEYS, "sales")
    )


def find_similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's five nearest peers for benchmarking, by cosine similarity of family mix."""
    peers = nearest_neighbours(
        _load_store_profiles(spark, data_dir), "store_nbr", "profile", N_PEERS
    )
    return peers.withColumnRenamed("neighbour", "peer_store_nbr")


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by family mix and compute each store's distance to its centroid."""
    return k_means_segments(
        _load_store_profiles(spark, data_dir), "store_nbr", "profile", N_SEGMENTS
    )


def family_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales correlation of each pair of families over the store-days with sales recorded for both."""
    baskets = (
        load_grouped_records(spark, data_dir, STORE_DAY, "family", "sales")
        .map(store_day_baskets)
        .union()
    )
    return pairwise_correlation(baskets, "basket").toDF(
        "family_a", "family_b", "n_store_days", "correlation"
    )
