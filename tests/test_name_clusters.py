"""Tests for name clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from lotkeeper.analytics.names import cluster_similar_names
from lotkeeper.operators.components import find_connected_components
from lotkeeper.tables import PRODUCTS
from tests.support.rows import collect_sorted, create_df, product, run_duckdb_sql


def roots(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        merged = {labels[src], labels[dst]}
        labels |= {node: min(merged) for node in labels if labels[node] in merged}
    return labels


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_clusters(names):
    accent_map = str.maketrans("áéíóúüñ", "aeiouun")
    keys = [
        " ".join(filter(None, name.lower().translate(accent_map).split(" ")))
        for name in names
    ]
    pairs = combinations([i for i, key in enumerate(keys) if key], 2)
    labels = roots(
        range(len(keys)),
        [(a, b) for a, b in pairs if is_one_edit_apart(keys[a], keys[b])],
    )
    sizes = Counter(labels.values())
    return [(product_id, root, sizes[root]) for product_id, root in labels.items()]


def collect_name_clusters(spark, names):
    return collect_sorted(
        cluster_similar_names(
            create_df(spark, PRODUCTS, *map(product, range(len(names)), names))
        )
    )


def test_random_short_names_match_brute_force(spark):
    rng = Random(2)
    names = [
        "".join(rng.choices("aÁbcñN 🎁\t", k=rng.randrange(9))) for _ in range(400)
    ]
    assert collect_name_clusters(spark, names) == brute_force_clusters(names)


def test_clusters_are_transitive_and_exclude_transpositions_and_empty_names(spark):
    chain = ["x" * 250 + "a" * step + "b" * (30 - step) for step in range(31)]
    names = [*Random(1).sample(chain, 31), "taza", "tzaa", "", " ", "q"]
    expected = brute_force_clusters(names)
    assert [size for _, _, size in expected] == [31] * 31 + [1] * 5
    assert collect_name_clusters(spark, names) == expected


def test_sample_catalog_matches_brute_force(spark, data_dir):
    names = [
        name
        for (name,) in run_duckdb_sql(
            "SELECT name FROM products", data_dir / "sf0.001"
        )[1]
    ]
    assert collect_name_clusters(spark, names) == brute_force_clusters(names)


@pytest.mark.parametrize("shape", ["path", "hub", "sparse"])
def test_connected_components_across_many_partitions(slicing_spark, shape):
    rng = Random(4)
    nodes = rng.sample(range(-300, 300), 300)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "hub": [(max(nodes), node) for node in nodes],
        "sparse": [tuple(rng.choices(nodes, k=2)) for _ in range(170)],
    }[shape]
    components_df = find_connected_components(
        slicing_spark.createDataFrame(edges, "one bigint, other bigint")
    )
    expected = [
        (node, root) for node, root in roots(nodes, edges).items() if node != root
    ]
    assert collect_sorted(components_df) == sorted(expected)
