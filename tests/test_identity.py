"""Tests that compare identity resolution with brute-force pairwise matching."""

import random
from itertools import combinations

import pytest

from churnlake.operators.components import connected_components
from churnlake.operators.identity import build_identity_edges, resolve_identities
from churnlake.session import create_local_df
from tests.comparison import collect_sorted
from tests.samples import ago, customer, make_run, transaction


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def get_match_attributes(row) -> list:
    texts = (row.nombre_completo, row.ciudad)
    tokens = [
        [token for token in (text or "").lower().split(" ") if token] for text in texts
    ]
    return [*tokens, row.fecha_nacimiento, row.fecha_alta_cliente]


def test_chain_and_star_graphs_form_separate_components(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(150, 200)),
        (300, 300),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node int, neighbour int")
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        range(150, 201), 150
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_resolved_identities_match_pairwise_comparison(spark, request, seed):
    if seed:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(seed)
    names = [
        "Ana Paz",
        " ana  PAZ",
        "Ana\tPaz",
        "Ána Paz",
        "Luis",
        "Lima",
        "Eva",
        " ",
        None,
    ]
    customers = [
        customer(
            f"C{number}",
            name=rng.choice(names),
            city=rng.choice(["Lima", "lima ", "Ica", "Puno", "Luis", "", None]),
            born=rng.choice([None, "s/f", *(f"2000-01-0{day}" for day in range(1, 4))]),
            joined=rng.choice([None, *(f"2000-01-0{day}" for day in range(1, 5))]),
        )
        for number in range(250)
    ]
    transactions = [
        transaction(f"C{number}", ago(number)) for number in range(0, 250, 3)
    ]
    customer_360_df = make_run(spark, transactions, customers).customer_360
    rows = {row.id_cliente: row for row in customer_360_df.collect()}
    edges = [
        (src, dst)
        for src, dst in combinations(rows, 2)
        if sum(
            bool(a) and a == b
            for a, b in zip(
                get_match_attributes(rows[src]), get_match_attributes(rows[dst])
            )
        )
        >= 3
    ]
    expected = []
    for id_cliente, ids in sorted(find_connected_components(rows, edges).items()):
        idle_days = {rows[member].dias_sin_transaccion for member in ids} - {None}
        expected.append((id_cliente, min(ids), len(ids), min(idle_days, default=None)))
    assert max(n_ids for _, _, n_ids, _ in expected) > 5
    assert collect_sorted(resolve_identities(customer_360_df)) == expected


def test_edge_count_is_linear_for_shared_placeholder_identity(spark):
    customers = [customer(f"C{number}", name="SIN NOMBRE") for number in range(500)]
    assert (
        build_identity_edges(make_run(spark, customers=customers).master).count()
        == 4 * 500
    )


def test_long_chain_does_not_stall_query_planner(spark):
    edges_df = spark.range(5000).selectExpr("id AS node", "id + 1 AS neighbour")
    assert collect_sorted(connected_components(edges_df)) == [
        (node, 0) for node in range(5001)
    ]
