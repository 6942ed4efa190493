"""Tests for generic operators against brute force, with skewed data and lowered size thresholds."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.errors import DataQualityError
from chartlake.operators import quantiles
from chartlake.operators.cooccurrence import Cooccurrence
from chartlake.operators.gates import check_not_empty, check_not_null, enforce_checks
from chartlake.operators.graphs import connected_components, trace_roots
from chartlake.operators.joins import LookupTable, null_safe_join, upsert
from chartlake.operators.running import running
from tests.builders import make_df
from tests.comparison import physical_plan, rows

KEYED_VALUES = st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 99))


@given(existing=KEYED_VALUES, updates=KEYED_VALUES)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, updates):
    target, source = (
        make_df(spark, "k INT, v INT", list(d.items())) for d in (existing, updates)
    )
    df = upsert(target, source, ["k"])
    assert (
        rows(df)
        == rows(upsert(df, source, ["k"]))
        == sorted((existing | updates).items())
    )


def test_upsert_never_matches_null_keys(spark):
    target, source = (
        make_df(spark, "k INT, v INT", [(None, value)]) for value in (1, 2)
    )
    assert rows(upsert(target, source, ["k"])) == [(None, 1), (None, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_and_matches_unsalted_join(spark, at_scale, how):
    keys = ["hot"] * 40 + [None] * 20 + ["warm"] * 9 + ["cold", "absent"]
    facts = make_df(spark, "n INT, k STRING", list(enumerate(keys)))
    lookup = make_df(
        spark, "k STRING, v INT", [("hot", 1), ("hot", 2), (None, 3), ("warm", 4)]
    )
    joined = LookupTable(lookup, ["k"]).join_to(facts, how)
    assert "_salt" in physical_plan(joined)
    assert rows(joined) == rows(null_safe_join(facts, lookup, ["k"], how))


def test_salting_distributes_hot_key_across_tasks(spark, at_scale):
    facts = make_df(spark, "n INT, k STRING", list(enumerate(["hot"] * 600)))
    joined = LookupTable(make_df(spark, "k STRING", [("hot",)]), ["k"]).join_to(facts)
    rows_per_task = Counter(
        task for (task,) in joined.select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 150


def test_small_lookup_is_broadcast(spark):
    lookup = make_df(spark, "k STRING", [("a",)])
    plan = physical_plan(LookupTable(lookup, ["k"]).join_to(lookup))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_running_aggregates_accumulate_across_range_partitions(spark, at_scale):
    rng = random.Random(1)
    sizes = {0: 3, 1: 90, 2: 1, None: 30}
    groups = {
        key: [rng.randint(-50, 50) for _ in range(size)] for key, size in sizes.items()
    }
    data = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    result = running(
        make_df(spark, "k INT, n INT, v INT", data),
        ["n"],
        ["k"],
        sums={"s": "v"},
        maxima={"m": "v"},
    )
    assert rows(result, "k", "n", "s", "m") == [
        (key, index, *aggregates)
        for key, values in groups.items()
        for index, aggregates in enumerate(
            zip(accumulate(values), accumulate(values, max))
        )
    ]


@pytest.fixture(scope="module")
def distributions():
    rng = random.Random(2)
    return {
        "heavy tail": [rng.paretovariate(0.5) for _ in range(30_000)],
        "one value": [7.0] * 5_000,
        "a gap in the middle": [rng.random() + 1e9 * (n % 2) for n in range(4_000)],
        "ties at the median": [
            float(rng.choice([0, 0, rng.gauss()])) for _ in range(6_001)
        ],
        "tiny": [3.0, -1.0],
        None: [1.0],
    }


@pytest.fixture
def measurements(spark, distributions):
    records = [
        (key, value) for key, values in distributions.items() for value in values
    ]
    return make_df(
        spark, "k STRING, v DOUBLE", [*records, ("tiny", None), ("only null", None)]
    )


def test_quantiles_are_exact_after_clamping(at_scale, distributions, measurements):
    probabilities = {"low": 0.001, "middle": 0.5, "high": 0.95}
    actual = quantiles.exact_quantiles(
        measurements, ["k"], "v", probabilities
    ).collect()
    assert {key: quantile_values for key, *quantile_values in actual} == {
        key: [
            sorted(values)[math.ceil(p * len(values)) - 1]
            for p in probabilities.values()
        ]
        for key, values in distributions.items()
    } | {"only null": [None] * 3}


def test_medians_are_exact_after_clamping(at_scale, distributions, measurements):
    actual = dict(quantiles.exact_median(measurements, ["k"], "v", "median").collect())
    assert actual.pop("only null") is None
    assert actual == {
        key: statistics.median(values) for key, values in distributions.items()
    }


def test_clamping_limits_distinct_values_per_group(at_scale, measurements):
    clamped = quantiles.clamp_around_quantiles(
        measurements, ["k"], "v", {"middle": 0.5}
    )
    distinct_counts = clamped.groupBy("k").agg(F.count_distinct("middle")).collect()
    assert max(count for _, count in distinct_counts) < 20


def test_trace_roots_resolves_long_branching_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    edge_cases = [
        (0, None),
        (500, 7),
        (600, 999),
        (700, 701),
        (701, 700),
        (702, 701),
        (800, 800),
    ]
    roots = trace_roots(
        make_df(spark, "node BIGINT, parent BIGINT", chain + edge_cases)
    )
    assert rows(roots) == [(node, 0, node) for node in range(300)] + [
        (500, 0, 8),
        (600, 600, 0),
    ]


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = random.Random(3).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    edges = make_df(spark, "a INT, b INT", [*zip(path, path[1:]), *star, (500, 500)])
    labels = dict(connected_components(edges).collect())
    assert labels == dict.fromkeys(range(200), 0) | dict.fromkeys(range(300, 400), 300)


def test_cooccurrence_matches_pairwise_brute_force(spark, at_scale):
    groups = [
        set("abcde"),
        set("abc"),
        set("abf"),
        set("fg"),
        set("a"),
        set("y"),
        set("z"),
    ]
    nodes = sorted(set().union(*groups))
    weights = Counter(pair for group in groups for pair in permutations(group, 2))
    out_weights = Counter(node for node, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(5):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    graph = Cooccurrence(
        make_df(spark, "g INT, m STRING", memberships * 2 + [(0, None)]), "g", "m"
    )
    assert dict(graph.page_rank(5, 0.85).collect()) == pytest.approx(scores, rel=1e-12)
    degrees = Counter(node for node, _ in weights)
    assert rows(graph.neighbour_counts()) == [(node, degrees[node]) for node in nodes]
    assert rows(graph.repeated_partners(), "member", "partner", "shared") == sorted(
        (*pair, weight) for pair, weight in weights.items() if weight > 1
    )


def test_cooccurrence_avoids_pair_explosion_for_large_group(spark):
    large_group = spark.range(100_000).select(
        F.lit(0).alias("g"), F.col("id").alias("m")
    )
    small_group = make_df(spark, "g INT, m BIGINT", [(1, 5), (1, 6), (1, -1)])
    graph = Cooccurrence(large_group.union(small_group), "g", "m")
    assert rows(graph.repeated_partners()) == [(5, 6, 2, 1.0), (6, 5, 2, 1.0)]
    by_degree = graph.neighbour_counts().groupBy("neighbours").count()
    assert rows(by_degree) == [(2, 1), (99_999, 99_998), (100_000, 2)]


def test_quality_checks_report_metrics_and_raise_only_when_enforced(spark):
    ids = make_df(spark, "video_id STRING", [("a",), (None,), (None,)])
    enforce_checks(check_not_empty(ids, "bronze"))
    assert rows(check_not_null(ids, "video_id")) == [("video_id_not_null", 3, 2, False)]
    with pytest.raises(DataQualityError, match="observed=2"):
        enforce_checks(check_not_null(ids, "video_id"))
