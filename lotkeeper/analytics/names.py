"""Detect likely duplicate products through normalized and fuzzy name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.functions.text import match_key
from lotkeeper.operators.components import find_connected_components
from lotkeeper.operators.lots import aggregate_stock
from lotkeeper.operators.skew import look_up, get_shuffle_partitions
from lotkeeper.sources.scratch import materialize


def find_duplicate_names(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Find duplicate product names, ignoring case, accents and spacing, with their combined stock."""
    return (
        products.filter("trim(name) != ''")
        .join(aggregate_stock(stock), "product_id", "left")
        .groupBy(match_key("name").alias("name_key"))
        .agg(
            count("*").alias("product_count"),
            F.min("product_id").alias("first_product_id"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            coalesce_zero(F.sum("total")).alias("active_units"),
        )
        .filter("product_count > 1")
    )


def cluster_similar_names(products: DataFrame) -> DataFrame:
    """Cluster products whose match keys are transitively connected by single-character edits.

    Keys are deduplicated first, so a placeholder name shared by many products is a single node.
    """
    product_keys = materialize(
        products.select("product_id", match_key("name").alias("key"))
    )
    nodes = materialize(
        product_keys.filter("key != ''")
        .groupBy("key")
        .agg(F.min("product_id").alias("node"), count("*").alias("products"))
    )
    clusters = materialize(
        nodes.join(
            find_connected_components(_build_fuzzy_match_edges(nodes)), "node", "left"
        ).selectExpr("key", "products", "coalesce(root, node) AS cluster_id")
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.sum("products").alias("cluster_size")
    )
    clusters_with_size = look_up(
        clusters, cluster_sizes, spread_by="key", on="cluster_id"
    )
    return look_up(
        product_keys, clusters_with_size, spread_by="product_id", on="key"
    ).select(
        "product_id",
        coalesce("cluster_id", "product_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_fuzzy_match_edges(nodes: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name generates blocking patterns by substituting or inserting a wildcard at every position.
    Two names are one edit apart if and only if they share a pattern, so each is linked to the
    lowest node ID with that pattern. A pattern matches at most one name per possible character,
    and is shuffled as a 128-bit hash regardless of name length.
    """
    # Slot 2i inserts the wildcard after i characters; slot 2i + 1 replaces the next character.
    slots = nodes.repartition(get_shuffle_partitions(nodes)).selectExpr(
        "node", "key", "explode(sequence(0, 2 * length(key))) AS slot"
    )
    pattern_hashes = slots.selectExpr(
        "node",
        "left(key, slot DIV 2) AS head",
        "substr(key, (slot + 1) DIV 2 + 1) AS tail",
    ).selectExpr(
        "node", "xxhash64(1, head, tail) AS high", "xxhash64(2, tail, head) AS low"
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return pattern_hashes.select("node", min_node.alias("first"))
