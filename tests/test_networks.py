"""Test the graph analyses and the price index against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from estate_analytics.functions.expressions_sql import parse_date_sql
from estate_analytics.models.networks import city_demand_rank, linked_customer_accounts
from estate_analytics.models.price_index import fit_index, repeat_price_index
from estate_analytics.reports.joined_sql import CUSTOMER_REQUESTS
from tests.helpers import assert_same_rows, collect_rows, run_sql


def test_long_chain_and_shared_phone_each_form_one_connected_component(
    spark, make_source
):
    # All email addresses and phone numbers are synthetic.
    ids = random.Random(2).sample(range(-500, 500), 602)
    chain_ids = ids[:300]
    shared_phone_ids = ids[300:600]
    isolated_ids = ids[600:]
    customers = [
        *(
            {
                "id": key,
                "email": f" {'mM'[n % 2]}{n // 2}@x.example",
                "phone": f"({(n + 1) // 2})",
            }
            for n, key in enumerate(chain_ids)
        ),
        *({"id": key, "email": " ", "phone": "+99 999"} for key in shared_phone_ids),
        *(
            {"id": key, "email": email, "phone": "none"}
            for key, email in zip(isolated_ids, "éÉ")
        ),
    ]
    components = [chain_ids, shared_phone_ids, *([key] for key in isolated_ids)]
    assert_same_rows(
        collect_rows(linked_customer_accounts(spark, make_source(customers=customers))),
        [
            (key, min(component), len(component))
            for component in components
            for key in component
        ],
    )


def reference_ranks(data_dir):
    _, edges = run_sql(
        data_dir, f"select city, preferred_city from {CUSTOMER_REQUESTS}"
    )
    edges = [(src, dst) for src, dst in edges if src and dst and src != dst]
    cities = sorted({city for edge in edges for city in edge})
    num_cities = len(cities)
    weights = np.zeros((num_cities, num_cities), int)
    for src, dst in edges:
        weights[cities.index(src), cities.index(dst)] += 1
    transition_probs = [
        row / row.sum() if row.any() else np.ones(num_cities) / num_cities
        for row in weights
    ]
    coefficients = (
        np.eye(num_cities)
        - 0.85 * np.reshape(transition_probs, (num_cities, num_cities)).T
    )
    scores = np.linalg.solve(coefficients, np.full(num_cities, 0.15) / num_cities)
    return list(
        zip(cities, weights.sum(0), weights.sum(1), scores.tolist(), strict=True)
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_city_ranks_match_exact_pagerank_solution(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_folder")
    assert_same_rows(
        collect_rows(city_demand_rank(spark, data_dir)), reference_ranks(data_dir)
    )


def test_city_ranks_converge_with_closed_cycle_and_dangling_nodes(spark, make_source):
    edges = ["ab", "ba", "ca", "cd", "cd", "ce", "fg"]
    source = make_source(
        customers=[{"city": src} for src, _ in edges],
        property_requests=[
            {"customer_id": key, "preferred_city": edge[1]}
            for key, edge in enumerate(edges, 1)
        ],
    )
    assert_same_rows(
        collect_rows(city_demand_rank(spark, source)), reference_ranks(source)
    )


def reference_price_index(data_dir):
    _, changes = run_sql(
        data_dir,
        f"""select oracle_id, date_trunc('quarter', day)::date, new_price::double
            from (select *, {parse_date_sql("modification_date")} as day from property_history)
            where oracle_id is not null and new_price > 0 and day is not null
            order by day, mongo_id""",
    )
    histories = defaultdict(list)
    for listing_id, *change in changes:
        histories[listing_id].append(change)
    pairs = [
        (earlier, later, math.log(new_price / old_price))
        for history in histories.values()
        for (earlier, old_price), (later, new_price) in pairwise(history)
        if earlier != later
    ]
    pair_counts = Counter(quarter for pair in pairs for quarter in pair[:2])
    quarters = sorted(pair_counts)
    if not pairs:
        return []
    design_matrix = [
        [(q == later) - (q == earlier) for q in quarters[1:]]
        for earlier, later, _ in pairs
    ]
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix, [log_return for *_, log_return in pairs])[0],
    ]
    connected = {quarters[0]}
    for _ in quarters:
        connected.update(*(pair[:2] for pair in pairs if connected & {*pair[:2]}))
    return [
        (
            quarter,
            pair_counts[quarter],
            100 * math.exp(log_level) if quarter in connected else None,
        )
        for quarter, log_level in zip(quarters, log_levels, strict=True)
    ]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_price_index_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_folder")
    assert_same_rows(
        collect_rows(repeat_price_index(spark, data_dir)),
        reference_price_index(data_dir),
    )


def test_quarters_disconnected_from_base_quarter_have_null_index(spark, make_source):
    changes = [(1, 2020, 100), (1, 2022, 150), (2, 2021, 7), (2, 2023, 9), (3, 2024, 5)]
    history = [
        {
            "oracle_id": listing_id,
            "modification_date": f"{year}-02-01",
            "new_price": price,
        }
        for listing_id, year, price in changes
    ]
    expected = {2020: 100.0, 2021: None, 2022: 150.0, 2023: None}
    assert_same_rows(
        collect_rows(repeat_price_index(spark, make_source(property_history=history))),
        [(date(year, 1, 1), 1, index) for year, index in expected.items()],
    )


@pytest.mark.parametrize("seed", range(40))
def test_fit_index_recovers_known_levels_from_skewed_pair_counts(seed):
    rng = random.Random(seed)
    num_periods = rng.choice([2, 3, 20, 300])
    log_levels = [
        0,
        *(rng.choice([0, rng.uniform(-1, 1)]) for _ in range(num_periods - 1)),
    ]
    period_pairs = {tuple(sorted(rng.sample(range(num_periods), 2))) for _ in range(9)}
    period_pairs.update(pairwise(range(num_periods)))
    pair_stats = [
        {
            "earlier": date(1800 + earlier, 1, 1),
            "later": date(1800 + later, 1, 1),
            "pairs": (num_pairs := 10 ** rng.randrange(10)),
            "growth": float(num_pairs * (log_levels[later] - log_levels[earlier])),
        }
        for earlier, later in period_pairs
    ]
    fitted = fit_index(pa.Table.from_pylist(pair_stats))["price_index"].to_pylist()
    assert fitted == pytest.approx(
        [100 * math.exp(log_level) for log_level in log_levels], rel=1e-5
    )
