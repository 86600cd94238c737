"""Tests for row numbering, exact quantiles and connected components."""

import math
import random
from fractions import Fraction

import pytest

from dryspell.operators.components import find_connected_components
from dryspell.operators.ranks import number_rows, value_at_rank
from tests.made_up import create_df


def test_rows_are_numbered_consecutively_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        spark.range(1000).selectExpr("id * 7919 % 1000 AS value"),
        ["value"],
        "number",
        first=50,
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (value + 50, value) for value in range(1000)
    ]


@pytest.mark.parametrize("count", [0, 1, 5, 15, 3001])
def test_value_at_rank_returns_exact_quantile(spark, count):
    rng = random.Random(count)
    values = [
        rng.choice([7, rng.randrange(9000), rng.randrange(-(10**15), 10**12)])
        for _ in range(count)
    ]
    expected = sorted(values)[math.ceil(Fraction(4, 5) * count) - 1] if values else None
    df = create_df(spark, [{"value": value} for value in values], "value bigint")
    assert value_at_rank(df, "value", Fraction(4, 5)) == expected


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_finds_connected_components_of_chain_star_and_pairs(spark, setting, coalesced):
    setting("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    nodes = random.Random(2).sample(range(-5000, 5000), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = nodes[600:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *components[2:],
        *components[2:],
        (9999, 9999),
    ]
    labels_df = find_connected_components(
        create_df(spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint")
    )
    assert sorted(map(tuple, labels_df.collect())) == sorted(
        (node, min(component)) for component in components for node in component
    )
