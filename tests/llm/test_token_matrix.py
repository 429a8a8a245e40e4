import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm.token_matrix import link_families

TOKEN_SET_SCHEMA = pa.schema(
    dict.fromkeys(["number", "doc_id", "size"], pa.int64())
    | {"family": pa.binary(), "tokens": pa.list_(pa.int64()), "is_member": pa.bool_()}
)
token_ranges = st.builds(
    lambda start, n: set(range(start, start + n)),
    st.integers(-40, 40),
    st.integers(1, 150),
)
family_token_sets = st.lists(st.tuples(st.integers(0, 4), token_ranges), max_size=8)


def table(token_sets: list[tuple], is_member: bool) -> pa.Table:
    rows = (
        (family_id, family_id, len(tokens), bytes([family_id]), list(tokens), is_member)
        for family_id, tokens in token_sets
    )
    return pa.Table.from_pylist(
        [dict(zip(TOKEN_SET_SCHEMA.names, row)) for row in rows], TOKEN_SET_SCHEMA
    )


@settings(deadline=None, database=None)
@given(family_token_sets, family_token_sets, st.booleans(), st.integers(1, 100))
def test_returns_one_row_per_linked_family_pair_and_handles_empty_inputs(
    queries, members, same_group, min_jaccard_percent
):
    expected = {
        (
            family,
            other_family,
            len(query_tokens & member_tokens),
            len(query_tokens | member_tokens),
        )
        for family, query_tokens in queries
        for other_family, member_tokens in members
        if 100 * len(query_tokens & member_tokens)
        >= min_jaccard_percent * len(query_tokens | member_tokens)
        and (family < other_family or not same_group)
    }
    links = link_families(
        table(queries, same_group), table(members, True), min_jaccard_percent
    ).to_pylist()
    actual = [
        (link["family"][0], link["other_family"][0], link["n_shared"], link["n_union"])
        for link in links
    ]
    assert set(actual) <= expected
    assert sorted(link[:2] for link in actual) == sorted(
        {link[:2] for link in expected}
    )
