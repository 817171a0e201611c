from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import Sale, bag, get_physical_plan, raw
from tillsift.common import skew
from tillsift.operators.components import connected_components
from tillsift.operators.lookalikes import rekeyed_replay_clusters

SCHEMA = "key string, position int, value int"


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_skewed_rows():
    rng = Random(7)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{i % 40}" for i in range(90)]
    return [
        (key, position, rng.choice([None, rng.randrange(1000)]))
        for position, key in enumerate(keys)
    ]


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_group_scans_match_python_reference(session):
    groups = defaultdict(list)
    for key, position, value in generate_skewed_rows():
        groups[key].append((position, value))
    expected = [
        (
            key,
            position,
            value,
            index + 1,
            len(group),
            max(
                (
                    prior_value
                    for _, prior_value in group[:index]
                    if prior_value is not None
                ),
                default=None,
            ),
            group[index - 1][1:] if index else None,
            group[index + 1][1:] if index + 1 < len(group) else None,
        )
        for key, group in groups.items()
        for index, (position, value) in enumerate(group)
    ]
    actual = skew.Groups.of(
        session.createDataFrame(generate_skewed_rows(), SCHEMA), "key"
    ).with_scans(
        ["position"],
        number=skew.running_sum(F.lit(1)),
        size=skew.group_sum(F.lit(1)),
        record=skew.max_before(F.col("value")),
        previous=skew.previous_row("value"),
        following=skew.next_row("value"),
    )
    assert bag(actual) == bag(expected)


def test_group_aggregates_are_added_to_every_row(session):
    rows = generate_skewed_rows()
    min_position = {key: position for key, position, _ in reversed(rows)}
    actual = skew.Groups.of(
        session.createDataFrame(rows, SCHEMA), "key"
    ).with_aggregates(first=F.min("position"))
    assert bag(actual) == bag((*row, min_position[row[0]]) for row in rows)


def test_hot_key_is_spread_across_partitions(strained_spark):
    df = strained_spark.range(0, 4000, numPartitions=8).withColumn(
        "key", F.expr("string(id div 4000)")
    )
    groups = skew.Groups.of(df, "key")
    assert (
        max_partition_fraction(
            groups.with_scans(["id"], number=skew.running_sum(F.lit(1))).filter(
                "number > 0"
            )
        )
        < 0.5
    )
    assert (
        max_partition_fraction(
            groups.with_aggregates(size=F.count("*")).filter("size > 0")
        )
        < 0.5
    )
    assert (
        max_partition_fraction(
            skew.skew_aware_join(df, df.select("key").distinct(), ["key"])
        )
        < 0.5
    )
    assert max_partition_fraction(skew.repartition_for_write(df, "key")) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_is_null_safe_for_all_strategies(session, how):
    labels = {"hot": "h", None: "n", "k1": "one", "absent": "x"}
    lookup = session.createDataFrame(labels.items(), "key string, label string")
    joined = skew.skew_aware_join(
        session.createDataFrame(generate_skewed_rows(), SCHEMA), lookup, ["key"], how
    )
    assert bag(joined) == bag(
        (*row, labels.get(row[0]))
        for row in generate_skewed_rows()
        if how == "left" or row[0] in labels
    )


def test_lookup_above_threshold_is_not_broadcast(spark, strained_spark):
    def get_join_plan(session):
        return get_physical_plan(
            skew.skew_aware_join(session.range(100), session.range(100), ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained_spark)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_null_safe_join_for_all_strategies(session, how):
    labels = [
        ("hot", "h"),
        (None, "n"),
        ("k1", "one"),
        ("k1", "again"),
        ("absent", "x"),
    ]
    facts = session.createDataFrame(generate_skewed_rows(), SCHEMA)
    lookup = session.createDataFrame(labels, "key string, label string")
    assert bag(skew.bitmap_filtered_join(facts, lookup, ["key"], how)) == bag(
        skew.join_null_safe(facts, lookup, ["key"], how)
    )


@pytest.mark.parametrize("entries", [20_000, 40_000])
def test_bitmap_filtered_join_is_exact_with_hash_collisions_and_mixed_key_types(
    strained_spark, entries
):
    facts = strained_spark.range(100_000).selectExpr("int(id)")
    lookup = strained_spark.range(0, 2 * entries, 2)
    assert skew.bitmap_filtered_join(facts, lookup, ["id"]).count() == entries
    assert (
        skew.bitmap_filtered_join(facts, lookup, ["id"], "left_anti").count()
        == 100_000 - entries
    )


def test_bitmap_filtered_join_does_not_shuffle_unmatched_facts(strained_spark):
    facts = strained_spark.range(0, 4000, numPartitions=1)
    lookup = strained_spark.range(0, 4000, 40)
    assert (
        max_partition_fraction(
            skew.bitmap_filtered_join(facts, lookup, ["id"], "left_anti")
        )
        > 0.99
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(session, count):
    df = session.range(4000).selectExpr("id % 2 AS key", "id")
    expected = [(i % 2, i, i // 2 + 1) for i in range(2 * count)]
    assert bag(skew.top_n_per_group(df, ["key"], ["id"], count, "position")) == bag(
        expected
    )


def test_connected_components_match_brute_force_reference(session):
    rng = Random(11)
    chain = rng.sample(range(1000, 2000), 70)
    edges = list(zip(chain, chain[1:])) + [(2050, leaf) for leaf in range(2000, 2100)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(80)] + [
        (5000, 5000),
        edges[0][::-1],
    ]

    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    assert bag(
        connected_components(session.createDataFrame(edges, "one int, other int"))
    ) == bag(expected)


def test_chained_retries_and_rekeyed_duplicates_form_one_cluster(session):
    ids = [f"id{i:03}" for i in Random(13).sample(range(200), 200)]
    retry_chain = [
        Sale(key, price=str(step + offset))
        for step, key in enumerate(ids[:40])
        for offset in (0, 1)
    ]
    duplicates = [Sale(key, price="40") for key in ids[40:]]
    unlinked = [
        Sale(" ", price="1"),
        Sale("x", store=None),
        Sale("y", store=None),
        Sale("z"),
        Sale("z"),
    ]
    clusters = rekeyed_replay_clusters(
        raw(session, retry_chain + duplicates * 2 + unlinked)
    )
    assert bag(clusters) == bag((key, "id000", 200) for key in ids)
