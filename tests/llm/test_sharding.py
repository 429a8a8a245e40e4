import random
from collections import Counter, defaultdict
from graphlib import TopologicalSorter
from itertools import batched, combinations, pairwise, permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import sharding
from grantmill.llm.sharding import (
    compute_move_quotas,
    link_exact_duplicates,
    shard_by_links,
)
from tests.llm.support import documents, with_ids
from tests.support import create_df, to_sorted_tuples


def assign_and_check_shards(spark, doc_ids, edges, n_shards) -> dict[int, int]:
    """Return each document's shard, asserting that shards are balanced and slots are contiguous."""
    docs_df = create_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])
    rows = to_sorted_tuples(
        shard_by_links(
            docs_df, create_df(spark, "source long, target long", edges), n_shards
        )
    )
    assert [doc_id for doc_id, _, _ in rows] == sorted(set(doc_ids) - {None})
    slots_by_shard = defaultdict(list)
    for _, shard, slot in rows:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {doc_id: shard for doc_id, shard, _ in rows}


def count_cut_edges(shard_by_doc: dict[int, int], edges: list[tuple]) -> int:
    return sum(shard_by_doc[source] != shard_by_doc[target] for source, target in edges)


def test_no_edges_are_cut_when_shards_have_capacity(spark):
    edges = [
        (hub + leaf, hub) for hub in range(0, 200, 10) for leaf in range(1, 2 + hub % 7)
    ]
    assert (
        count_cut_edges(assign_and_check_shards(spark, range(1003), edges, 4), edges)
        == 0
    )


def test_oversized_component_fills_one_shard_and_overflows(spark, many_partitions):
    edges = [(leaf, 0) for leaf in range(1, 60)]
    assert (
        count_cut_edges(assign_and_check_shards(spark, range(160), edges, 8), edges)
        == 60 - 20
    )


def generate_clique_edges(
    n_documents: int, n_cliques: int, clique_size: int
) -> list[tuple]:
    members = random.Random(clique_size).sample(
        range(n_documents), n_cliques * clique_size
    )
    return [
        pair
        for clique in batched(members, clique_size)
        for pair in combinations(clique, 2)
    ]


def test_large_cliques_are_not_split(spark):
    edges = generate_clique_edges(3200, 4, 40)
    assert (
        count_cut_edges(assign_and_check_shards(spark, range(3200), edges, 16), edges)
        == 0
    )


def test_cliques_that_exactly_fill_shards_are_not_split(spark):
    edges = generate_clique_edges(3200, 320, 10)
    assert (
        count_cut_edges(assign_and_check_shards(spark, range(3200), edges, 16), edges)
        == 0
    )


def test_small_graph_edge_cut_matches_brute_force_minimum(spark):
    path_edges = [
        (source, target)
        for path in ((0, 7, 3, 9, 4, 10), (1, 5, 11, 2, 8, 6))
        for source, target in pairwise(path)
    ]
    edges = [
        *path_edges,
        (0, 3),
        (0, 9),
        (0, 4),
        (0, 10),
        (1, 11),
        (1, 2),
        (1, 8),
        (1, 6),
        (7, 5),
        (4, 8),
    ]
    bisections = (
        {doc_id: doc_id in half for doc_id in range(12)}
        for half in combinations(range(12), 6)
    )
    assert count_cut_edges(
        assign_and_check_shards(spark, range(12), edges, 2), edges
    ) == min(count_cut_edges(bisection, edges) for bisection in bisections)


def test_each_step_reduces_edge_cut_until_no_move_to_a_free_slot_improves_it(
    spark, monkeypatch
):
    rng = random.Random(1)
    cut_sizes = []
    original_step = sharding._LabelPropagation.step
    edges = sorted(
        {
            *(pair for pair in generate_clique_edges(48, 4, 12) if rng.random() < 0.4),
            *generate_clique_edges(48, 3, 2),
        }
    )

    def spy_step(propagation) -> bool:
        cut_sizes.append(
            count_cut_edges(
                dict(to_sorted_tuples(propagation.labels, "doc_id", "shard")), edges
            )
        )
        return original_step(propagation)

    monkeypatch.setattr(sharding._LabelPropagation, "step", spy_step)
    shard_by_doc = assign_and_check_shards(spark, range(60), edges, 3)
    neighbour_shard_counts = defaultdict(Counter)
    assert len(cut_sizes) > 1 and all(
        before > after for before, after in pairwise(cut_sizes)
    )
    for source, target in edges:
        neighbour_shard_counts[source][shard_by_doc[target]] += 1
        neighbour_shard_counts[target][shard_by_doc[source]] += 1
    shards_with_capacity = {
        shard
        for doc_id, shard in shard_by_doc.items()
        if doc_id not in neighbour_shard_counts
    }
    assert all(
        counts[shard] <= counts[shard_by_doc[doc_id]]
        for doc_id, counts in neighbour_shard_counts.items()
        for shard in shards_with_capacity
    )


def test_full_shards_exchange_documents_along_a_cycle():
    requested_moves = {(0, 1): 5, (1, 2): 3, (2, 0): 4, (2, 3): 9}
    assert compute_move_quotas(requested_moves, [0, 0, 0, 0]) == (
        {(0, 1): 3, (1, 2): 3, (2, 0): 3},
        [0, 0, 0, 0],
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.sampled_from(list(permutations(range(5), 2))), st.integers(1, 9)
    ),
    st.lists(st.integers(0, 3), min_size=5, max_size=5),
)
def test_quotas_respect_capacity_and_rejected_moves_are_acyclic(
    requested_moves, capacity
):
    quotas, remaining_capacity = compute_move_quotas(requested_moves, capacity)
    for shard in range(5):
        net_inflow = sum(
            n * ((target == shard) - (source == shard))
            for (source, target), n in quotas.items()
        )
        assert remaining_capacity[shard] == capacity[shard] - net_inflow >= 0
    assert all(0 < n <= requested_moves[shard_pair] for shard_pair, n in quotas.items())
    assert quotas or not any(capacity[target] for _, target in requested_moves)
    rejected_graph = TopologicalSorter()
    for shard_pair in Counter(requested_moves) - Counter(quotas):
        rejected_graph.add(*shard_pair)
    rejected_graph.prepare()


def test_handles_edge_case_ids_and_links_with_more_shards_than_documents(spark):
    assert (
        len(
            set(
                assign_and_check_shards(
                    spark,
                    [1, 1, 2, None, -3],
                    [(1, 1), (1, 2), (2, 1), (2, 9), (None, 2)],
                    16,
                ).values()
            )
        )
        == 3
    )


def test_exact_duplicates_link_to_first_occurrence(spark):
    docs_df = documents(spark, with_ids(["a", "b", "a", "a ", None, "", "a"]))
    assert to_sorted_tuples(link_exact_duplicates(docs_df)) == [(2, 0), (5, 4), (6, 0)]
