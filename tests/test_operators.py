"""Compare the DataFrame operators with brute-force results on small random tables with hot keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from grantmill.functions.names import to_safe_column_names
from grantmill.operators import encoding
from grantmill.operators.graphs import connected_components, find_nearest_sources
from grantmill.operators.joins import left_join, anti_join, semi_join, with_match_flag
from grantmill.operators.keys import (
    deduplicate_rows,
    resolve_latest_rows,
    resolve_unique_rows,
)
from grantmill.operators.nulls import is_sparse, count_nulls
from grantmill.operators.ordering import (
    with_row_number,
    with_descending_rank,
    with_running_totals,
)
from grantmill.operators.pairs import (
    Links,
    count_companions,
    find_first_companions,
    count_shared_groups,
)
from grantmill.operators.periods import exact_lags, as_of_lags
from grantmill.sources.scratch import get_shared_folder
from tests.support import create_df, to_sorted_tuples


def test_joins_preserve_rows_and_respect_null_safe_option(spark):
    df = create_df(spark, "k int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert to_sorted_tuples(left_join(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert to_sorted_tuples(left_join(df, lookup_df, ["k"], null_safe=True)) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]
    assert to_sorted_tuples(semi_join(df, lookup_df, ["k"])) == [(1,)]
    assert to_sorted_tuples(anti_join(df, lookup_df, ["k"])) == [(None,), (2,)]
    assert to_sorted_tuples(
        with_match_flag(df, lookup_df.union(lookup_df), ["k"], "found")
    ) == [(None, False), (1, True), (2, False)]
    with pytest.raises(TypeError):
        left_join(df, lookup_df.withColumn("k", col("k").cast("long")), ["k"])


def test_removes_exact_duplicates_and_treats_swapped_nulls_as_conflicts(spark):
    df = create_df(
        spark,
        "k int, a string, b string",
        [(1, "x", None), (1, "x", None), (2, "x", None), (2, None, "x")],
    )
    resolved = deduplicate_rows(df, ["k"])
    assert to_sorted_tuples(resolved.rows) == [(1, "x", None)]
    assert to_sorted_tuples(resolved.clashes) == [(2,)]
    assert to_sorted_tuples(resolve_unique_rows(df, ["k"]).clashes) == [(1,), (2,)]


def test_reports_conflicts_only_for_latest_version(spark):
    data = [
        (1, 1, "a"),
        (1, 1, "b"),
        (1, 2, None),
        (1, None, "c"),
        (2, 5, "a"),
        (2, 5, None),
        (3, None, "a"),
    ]
    resolved = resolve_latest_rows(
        create_df(spark, "k int, version long, v string", data), ["k"], "version"
    )
    assert to_sorted_tuples(resolved.rows) == [(1, 2, None)]
    assert to_sorted_tuples(resolved.clashes) == [(2,)]


def test_running_totals_and_ranks_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot"] * 6 + ["b", "c", None]), position, rng.randint(-5, 40))
        for position in range(600)
    ]
    df = create_df(spark, "g string, place int, w int", data)
    for row in with_running_totals(df, ["g"], ["place"], {"w": col("w")}).collect():
        assert row.running_w == sum(
            w for g, position, w in data if g == row.g and position <= row.place
        )
        assert row.group_w == sum(w for g, _, w in data if g == row.g)
    for row in with_row_number(df, ["g"], [desc("place")], "number").collect():
        assert row.number == sum(
            g == row.g and position >= row.place for g, position, _ in data
        )
    for row in with_descending_rank(df.dropna(), ["g"], "w", "rank").collect():
        assert row.rank == 1 + sum(g == row.g and w > row.w for g, _, w in data)


@pytest.fixture(scope="module")
def groups():
    """Map groups to members, with two dominant groups, one high-degree member and one isolated member."""
    rng = random.Random(3)
    members = [f"m{i}" for i in range(60)]
    small_groups = {
        group: {"m7", *rng.sample(members, rng.randint(1, 4))} for group in range(2, 40)
    }
    # Enough members for multi-chunk bitmaps, plus two whose shared group count would overflow a narrow counter.
    extra_members = [f"c{i}" for i in range(4000)]
    large_groups = {
        group: {"p", "q", *rng.sample(extra_members, rng.randint(2, 90))}
        for group in range(100, 220)
    }
    return {
        0: set(members),
        1: set(members[20:]),
        99: {"alone"},
        **small_groups,
        **large_groups,
    }


@pytest.fixture(scope="module")
def memberships(spark, groups):
    rows = [
        ("s", group, member) for group, members in groups.items() for member in members
    ]
    return create_df(spark, "scope string, group long, member string", rows)


@pytest.fixture(scope="module")
def shared(groups):
    return Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )


def test_blockwise_pairing_yields_each_pair_once(memberships, shared):
    pairs_df = count_shared_groups(memberships, ["scope"], block_size=7)
    assert to_sorted_tuples(pairs_df, "x", "y", "n_shared") == sorted(
        (*pair, n) for pair, n in shared.items()
    )


@pytest.mark.parametrize("block_size", [3, 256])
@pytest.mark.parametrize("one_in", [None, 2])
def test_bitmap_and_pairwise_strategies_together_find_all_links(
    groups, memberships, shared, one_in, block_size
):
    n_groups = Counter(member for members in groups.values() for member in members)
    adjacency = defaultdict(dict)
    for (x, y), n in shared.items():
        if n > 1 and (not one_in or n * one_in >= max(n_groups[x], n_groups[y])):
            adjacency[x][y] = adjacency[y][x] = n
    links = Links.among(memberships, ["scope"], one_in, block_size)
    assert to_sorted_tuples(links.per_member) == sorted(
        ("s", x, len(neighbors)) for x, neighbors in adjacency.items()
    )
    spanning_edges = to_sorted_tuples(links.spanning_edges, "source", "target")
    assert find_connected_components(spanning_edges) == find_connected_components(
        [(x, y) for x, neighbors in adjacency.items() for y in neighbors]
    )


def find_connected_components(edges: list[tuple]) -> list[list]:
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return sorted(map(sorted, components))


@pytest.mark.parametrize("block_size", [0, 3, 256])
def test_companions_match_brute_force_pairing(memberships, shared, block_size):
    adjacency = defaultdict(dict, alone={})
    for (x, y), n in shared.items():
        adjacency[x][y] = adjacency[y][x] = n
    expected_first = {
        member: min(neighbors.items(), default=(None, 0))
        for member, neighbors in adjacency.items()
    }
    expected_counts = {
        member: (len(neighbors), any(n > 1 for n in neighbors.values()))
        for member, neighbors in adjacency.items()
    }
    assert {
        row[1]: row[2:]
        for row in find_first_companions(memberships, ["scope"]).collect()
    } == expected_first
    assert {
        row[1]: row[2:]
        for row in count_companions(memberships, ["scope"], block_size).collect()
    } == expected_counts


def test_connected_components_handles_long_chain_star_and_separate_scopes(spark):
    chain = random.Random(4).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    edges_df = create_df(
        spark,
        "scope string, source long, target long",
        [*(("s", *edge) for edge in edges), ("t", 0, 200)],
    )
    components = defaultdict(set)
    for row in connected_components(edges_df, ["scope"]).collect():
        components[row.scope, row.component].add(row.node)
    expected = [set(chain), set(range(200, 260)), {400, 401}, {0, 200}]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_nearest_sources_match_bfs_on_deep_cyclic_graph(spark):
    rng = random.Random(9)
    shortcuts = [
        (node, node + rng.choice([-9, -1, 0, 2, 3]))
        for node in rng.sample(range(10, 190), 40)
    ]
    edges = [
        *pairwise(range(200)),
        *shortcuts,
        *pairwise([-30, *range(-29, 0), 30]),
        (999, 0),
        (-5, 500),
    ]
    frontier, expected = {0: 0, -30: -30}, {}
    for hops in range(len(edges)):
        expected |= {node: (hops, origin) for node, origin in frontier.items()}
        candidates = sorted(
            (
                (frontier[src], dst)
                for src, dst in edges
                if src in frontier and dst not in expected
            ),
            reverse=True,
        )
        frontier = {node: origin for origin, node in candidates}

    edges_df = create_df(
        spark, "scope string, source int, target int", [("s", *edge) for edge in edges]
    )
    sources_df = create_df(
        spark, "scope string, node int", [("s", 0), ("s", -30), ("s", -30), ("t", 10)]
    )
    n_folders = len(get_shared_folder(spark).children())
    actual = to_sorted_tuples(
        find_nearest_sources(edges_df, sources_df, ["scope"]),
        "scope",
        "node",
        "n_hops",
        "origin",
    )
    assert actual == [
        *(("s", node, *expected[node]) for node in sorted(expected)),
        ("t", 10, 0, 10),
    ]
    assert len(get_shared_folder(spark).children()) == n_folders + 1


def test_exact_and_as_of_lags(spark):
    history_df = create_df(
        spark,
        "k string, year int, v double",
        [("a", 2010, 1.0), ("a", 2013, None), ("a", 2015, 3.0)],
    )
    keys_df = create_df(
        spark,
        "k string, year int",
        [("a", 2010), ("a", 2014), ("a", 2015), ("a", None), ("b", 2015)],
    )
    exact_df = left_join(
        keys_df, exact_lags(history_df, ["k"], "year", (1, 2)), ["k", "year"]
    ).where("year > 2010 AND k = 'a'")
    assert to_sorted_tuples(exact_df, "year", "t1.year", "t2.year") == [
        (2014, 2013, None),
        (2015, None, 2013),
    ]
    as_of_df = as_of_lags(history_df, keys_df, ["k"], "year", (1, 2))
    assert to_sorted_tuples(as_of_df, "k", "year", "t1.year", "t1.v", "t2.year") == [
        ("a", 2010, None, None, None),
        ("a", 2014, 2013, None, 2010),
        ("a", 2015, 2013, None, 2013),
        ("b", 2015, None, None, None),
    ]


def test_null_counts_across_column_batches_and_five_percent_threshold(spark):
    df = spark.range(200).selectExpr(
        "'g' AS g", *(f"if(id < {n}, NULL, id) AS c{n}" for n in range(130))
    )
    null_counts_df = count_nulls(df, ["g"]).withColumn("is_sparse", is_sparse())
    assert to_sorted_tuples(null_counts_df.drop("g")) == sorted(
        (f"c{n}", 200, n, n > 10) for n in range(130)
    )


def test_one_hot_encoding_is_case_sensitive(spark):
    df = create_df(
        spark, "id int, place string", [(1, "Foz"), (2, "FOZ"), (3, "a.b"), (4, None)]
    )
    categories = encoding.collect_categories(
        encoding.category_values(df, [], ["place"])
    )[()]
    encoded_df = encoding.one_hot_encode(
        df, categories, to_safe_column_names(encoding.labels(categories))
    )
    assert encoded_df.columns[2:] == ["place_FOZ", "place_Foz~2", "place_a.b"]
    active_labels_df = encoded_df.select(
        "id", encoding.active_labels(encoded_df.columns[2:])
    )
    assert to_sorted_tuples(active_labels_df) == [
        (1, ["place_Foz"]),
        (2, ["place_FOZ"]),
        (3, ["place_a.b"]),
        (4, []),
    ]


def test_encodes_all_categories_per_agency_regardless_of_total_cardinality(spark):
    group_exprs = (
        "explode(array('a', 'b')) AS agency",
        "explode(array('mean', 'zero')) AS fill_kind",
    )
    df = (
        spark.range(5_001)
        .selectExpr("id", *group_exprs)
        .selectExpr("*", "agency || id AS code")
    )
    categories_by_group = encoding.collect_categories(
        encoding.category_values(df, ["agency", "fill_kind"], ["code"])
    )
    assert [len(categories["code"]) for categories in categories_by_group.values()] == [
        5_001
    ] * 4
    categories = categories_by_group["b", "zero"]
    encoded_df = encoding.one_hot_encode(
        df.where("code = 'b5000'"),
        categories,
        to_safe_column_names(encoding.labels(categories)),
    )
    assert [
        name for name, value in encoded_df.first().asDict().items() if value == 1
    ] == ["code_b5000"]


def test_l2_normalization_scales_nonzero_rows_to_unit_length(spark):
    df = create_df(
        spark,
        "id int, a double, b double",
        [(1, 3.0, -4.0), (2, 0.0, 0.0), (3, None, 2.0)],
    )
    assert to_sorted_tuples(encoding.l2_normalize_rows(df, ["a", "b"])) == [
        (1, 0.6, -0.8),
        (2, 0.0, 0.0),
        (3, None, 1.0),
    ]
