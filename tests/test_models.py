"""Test the quality of the fitted machine learning models."""

import numpy as np
import pytest

from estate_analytics.entities import LISTINGS, REVIEWS
from estate_analytics.models import segments
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.tables import read_table
from tests.helpers import collect_rows, run_sql


@pytest.fixture(scope="module")
def larger_folder(data_root):
    return str(data_root / "sf0.01")


def test_segments_are_compact_and_converged(spark, larger_folder, tmp_path):
    actual = sorted(
        collect_rows(segments.customer_segments(spark, larger_folder, tmp_path))
    )
    _, expected = run_sql(
        larger_folder,
        """select customer_id, count(), ln(count()), avg(ln(max_budget)), avg(ln(min_surface))
           from property_requests
           where customer_id is not null and max_budget > 0 and min_surface > 0
           group by all order by customer_id""",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    features, labels = np.array(expected)[:, 2:], np.array(actual)[:, 2]
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.95

    profiles_df = (
        Warehouse.at(spark, tmp_path)
        .table("segment_profiles")
        .read()
        .orderBy("segment")
    )
    sizes, saved_centroids = zip(
        *collect_rows(profiles_df, "customers", "centre"), strict=True
    )
    assert list(sizes) == list(np.bincount(labels))
    assert np.array(saved_centroids) == pytest.approx(centroids)


@pytest.mark.parametrize("customers", [[], [None], [1], [1, 2, 3], [1, 1, 1, 2]])
def test_assigns_segments_to_few_or_identical_customers(spark, make_source, customers):
    requests = [
        {"customer_id": key, "max_budget": 7, "min_surface": 3} for key in customers
    ]
    invalid_requests = [
        {"customer_id": 9, "max_budget": 0, "min_surface": 3},
        {"customer_id": 9},
    ]
    segments_df = segments.customer_segments(
        spark, make_source(property_requests=requests + invalid_requests)
    )
    segment_by_customer = dict(collect_rows(segments_df, "customer_id", "segment"))
    assert segment_by_customer.keys() == set(customers) - {None}
    assert set(segment_by_customer.values()) <= set(range(6))
