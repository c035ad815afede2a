"""Co-purchase analyses match brute-force results regardless of the large-basket threshold."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.ledgers import make_clean_lines_df, sale
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows, run_sql
from tillbook.operators import co_purchases
from tillbook.operators.baskets import Baskets
from tillbook.operators.co_purchases import frequent_product_sets, product_pairs
from tillbook.operators.product_graph import (
    connected_components,
    product_centrality,
    product_groups,
)
from tillbook.plans import products, products_sql
from tillbook.session import settings

STOCK_CODES = [f"p{i}" for i in range(14)]


def generate_invoices() -> list[list[str]]:
    """Generate invoices with duplicate lines, some with nearly every product, and one with an isolated product."""
    rng = random.Random(0)
    typical_invoices = [
        rng.choices(STOCK_CODES, range(1, len(STOCK_CODES) + 1), k=rng.randint(1, 7))
        for _ in range(50)
    ]
    return [
        *typical_invoices,
        *[rng.sample(STOCK_CODES, size) for size in (14, 13, 13, 11, 9)],
        ["p1", "p2"] * 20,
        ["alone"],
    ]


INVOICES = generate_invoices()


def count_itemsets(size: int) -> Counter:
    return Counter(
        itemset
        for invoice in INVOICES
        for itemset in combinations(sorted(set(invoice)), size)
    )


def make_baskets(spark, invoices, **options) -> Baskets:
    sales = [
        sale(invoice=str(invoice_no), stockcode=code)
        for invoice_no, codes in enumerate(invoices)
        for code in codes
    ]
    return Baskets(
        make_clean_lines_df(spark, [*sales, sale(invoice=None), sale(stockcode=None)]),
        **options,
    )


@pytest.fixture(scope="module", params=[100, 4], ids=["none large", "many large"])
def baskets(request, spark) -> Baskets:
    return make_baskets(spark, INVOICES, large_size=request.param)


@pytest.mark.parametrize("min_baskets", [1, 3, 7])
def test_product_pairs_match_brute_force(spark, baskets, min_baskets):
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(2).items()
        if count >= min_baskets
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            product_pairs(baskets, min_baskets).select("code_a", "code_b", "baskets"),
            expected,
        )


@pytest.mark.parametrize("one_in", [3, 4])
def test_strong_pairs_match_brute_force(spark, baskets, one_in):
    item_counts = count_itemsets(1)
    expected = [
        (a, b, count)
        for (a, b), count in count_itemsets(2).items()
        if count >= 3 and count * one_in >= item_counts[a,] + item_counts[b,] - count
    ]
    with settings(spark, LARGE_DATA_CONF):
        pairs = rows(
            co_purchases.find_strong_pairs(baskets, 3, one_in).select(
                "code_a", "code_b", "baskets"
            )
        )
    assert expected
    assert_same_rows([(*sorted(codes), count) for *codes, count in pairs], expected)


def test_product_groups_prune_pairs_that_cannot_reach_jaccard_threshold(
    spark, monkeypatch
):
    original_count_pairs = co_purchases._count_pairs
    captured_dfs = []

    def spy_count_pairs(*args):
        captured_dfs.append(original_count_pairs(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(co_purchases, "_count_pairs", spy_count_pairs)
    rare_codes = [f"rare {i}" for i in range(12)]
    # The saucer appears in exactly 10% of the mug's 40 baskets.
    invoices = [["mug", "saucer"]] * 4 + [["mug", code] for code in rare_codes] * 3
    groups_df = product_groups(make_baskets(spark, invoices))
    assert_same_rows(
        groups_df,
        [
            ("mug", "mug", 2),
            ("saucer", "mug", 2),
            *[(code, code, 1) for code in rare_codes],
        ],
    )
    assert [pairs_df.count() for pairs_df in captured_dfs] == [1]


def test_finds_frequent_itemsets_of_every_size(baskets):
    expected = [
        (list(itemset), size, count, count / len(INVOICES))
        for size in range(2, len(STOCK_CODES) + 1)
        for itemset, count in count_itemsets(size).items()
        if count >= 5
    ]
    assert max(size for _, size, *_ in expected) >= 5
    assert_same_rows(
        frequent_product_sets(baskets, Fraction(8, 100), min_baskets=2), expected
    )


def test_huge_basket_is_counted_without_pair_explosion(spark):
    all_codes = [str(i) for i in range(65_000)]
    pairs_df = product_pairs(
        make_baskets(spark, [all_codes, *[["7", "8"]] * 4, *[["8", "9"]] * 3])
    )
    assert rows(pairs_df.select("code_a", "code_b", "baskets")) == [("7", "8", 5)]


def reference_pagerank(pair_counts: dict[tuple[str, str], int]) -> dict[str, float]:
    codes = sorted({code for pair in pair_counts for code in pair})
    weights = np.zeros((len(codes), len(codes)))
    for (a, b), count in pair_counts.items():
        weights[codes.index(a), codes.index(b)] = weights[
            codes.index(b), codes.index(a)
        ] = count
    coefficients = np.eye(len(codes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            codes,
            np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes))),
            strict=True,
        )
    )


def test_centrality_matches_reference_pagerank(baskets):
    assert dict(rows(product_centrality(baskets))) == pytest.approx(
        reference_pagerank(count_itemsets(2)), rel=1e-8
    )


def test_centrality_on_edge_case_data(spark, awkward_data):
    _, pairs = run_sql(
        awkward_data,
        f"{products_sql.BASKETS} SELECT code_a, code_b, baskets FROM pairs",
    )
    with settings(spark, LARGE_DATA_CONF):
        scores = dict(rows(products.product_centrality(spark, str(awkward_data))))
    assert scores == pytest.approx(
        reference_pagerank({(a, b): count for a, b, count in pairs}), rel=1e-8
    )


@pytest.mark.parametrize(
    ("invoices", "scores"), [([["a"], ["b"]], {}), ([["a", "b"]], {"a": 0.5, "b": 0.5})]
)
def test_centrality_on_graphs_with_zero_or_one_edge(spark, invoices, scores):
    assert dict(
        rows(product_centrality(make_baskets(spark, invoices)))
    ) == pytest.approx(scores)


def test_long_chains_become_one_component_each(spark):
    nodes = random.Random(0).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:]]
    edges = [
        {"a": min(pair), "b": max(pair)}
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]
    expected = [
        (min(chain), node) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(pa.Table.from_pylist(edges))),
        expected,
    )
