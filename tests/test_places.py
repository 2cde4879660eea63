import numpy as np
import pandas as pd
import pytest

from tastegrid.operators.places import density
from tastegrid.operators.places.geocoding import geocode_clusters, with_nearest_place
from tastegrid.operators.places.neighbors import nearest_neighbors
from tastegrid.queries import places, places_sql
from tests.building import make_points, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import executed_plans


def neighbor_matrix(coordinates, radius):
    deltas = coordinates[:, None] - coordinates[None]
    return (deltas * deltas).sum(axis=2) <= radius * radius


def brute_force_clusters(coordinates, radius, min_points):
    """Return DBSCAN labels and a core point mask, using breadth-first search from each core point in order."""
    is_neighbor = neighbor_matrix(coordinates, radius)
    is_core = is_neighbor.sum(axis=1) >= min_points
    labels = np.full(len(coordinates), -1)
    for start in np.flatnonzero(is_core):
        frontier = (np.arange(len(is_core)) == start) & (labels < 0)
        cluster_id = labels.max() + 1
        while frontier.any():
            labels[frontier] = cluster_id
            frontier = is_neighbor[frontier & is_core].any(axis=0) & (labels < 0)
    return labels, is_core


def assert_clusters_match_brute_force(spark, coordinates, radius, min_points):
    labels, is_core = brute_force_clusters(coordinates, radius, min_points)
    result = rows(
        density.cluster_businesses(make_points(spark, coordinates), radius, min_points)
    )
    assert [row[-2] for row in result] == list(labels)
    assert [row[-1] for row in result] == list(
        np.select([is_core, labels >= 0], ["core", "border"], "noise")
    )
    return labels


def make_clustered_coordinates(seed):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(rng.uniform(-4, 4, 2), rng.uniform(0.05, 0.6), (60, 2))
        for _ in range(8)
    ]
    return rng.permutation(np.vstack([*clusters, rng.uniform(-6, 6, (150, 2))]))


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    line = np.array(
        [(0, longitude) for longitude in (0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10)]
    )
    assert list(
        assert_clusters_match_brute_force(spark, line, radius=1, min_points=4)
    ) == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def test_clusters_match_brute_force(spark):
    assert_clusters_match_brute_force(
        spark, make_clustered_coordinates(1), radius=0.4, min_points=8
    )


def test_clusters_match_brute_force_at_radius_boundary(spark):
    assert_clusters_match_brute_force(
        spark, np.round(make_clustered_coordinates(2), 1), radius=0.5, min_points=3
    )


@pytest.mark.parametrize(("gap", "cluster_count"), [(0.99999, 1), (1.00001, 2)])
def test_dense_cluster_connectivity_when_bounding_boxes_are_inconclusive(
    spark, gap, cluster_count
):
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    ring = 0.3 + 0.2 * np.column_stack([np.sin(angles), np.cos(angles)])
    coordinates = np.vstack([ring, ring + (0.4 + gap) / np.sqrt(2)])
    assert (
        assert_clusters_match_brute_force(
            spark, coordinates, radius=1, min_points=100
        ).max()
        + 1
        == cluster_count
    )


def test_radius_sweep_returns_one_row_per_radius_without_valid_points(spark):
    invalid_points = make_points(spark, [(None, 1.0), (91.0, 0.0)])
    assert rows(density.sweep_radii(invalid_points, [0.5, 2])) == [
        (0.5, 0, 0, 0, 0, 0),
        (2.0, 0, 0, 0, 0, 0),
    ]


def test_clustering_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="radii"):
        density.cluster_businesses(make_points(spark, []), radius=0)


def test_approximate_clusters_are_bounded_by_exact_clusters_at_inner_and_outer_radii(
    spark,
):
    coordinates = make_clustered_coordinates(3)
    result = to_pandas(
        density.cluster_approximately(make_points(spark, coordinates), 0.5, 20).orderBy(
            "business_id"
        )
    )
    labels = result.cluster.to_numpy()
    is_core = (result.role == "core").to_numpy()
    inner_labels, is_inner_core = brute_force_clusters(coordinates, 0.5, 20)
    outer_labels, is_outer_core = brute_force_clusters(coordinates, 0.55, 20)

    assert (
        is_core[is_inner_core].all()
        and is_outer_core[is_core].all()
        and (labels[is_core] >= 0).all()
    )
    assert (
        pd.Series(labels[is_inner_core]).groupby(inner_labels[is_inner_core]).nunique()
        == 1
    ).all()
    assert (
        pd.Series(outer_labels[is_core]).groupby(labels[is_core]).nunique() == 1
    ).all()
    assert (
        labels[neighbor_matrix(coordinates, 0.5)[:, is_core].any(axis=1)] >= 0
    ).all()
    same_cluster_core_neighbors = (
        neighbor_matrix(coordinates, 0.55) & is_core & (labels[:, None] == labels)
    )
    assert (same_cluster_core_neighbors.any(axis=1) == (labels >= 0)).all()


def test_nearest_neighbors_match_brute_force_across_densities(spark):
    rng = np.random.default_rng(4)
    clusters = [
        rng.normal((48, 11), stddev, (80, 2))
        for stddev in (1e-8, 1e-5, 1e-3, 0.05, 0.3)
    ]
    coordinates = rng.permutation(
        np.vstack([*clusters, np.tile((48.01, 11.0), (200, 1))])
    )
    lat, lon = np.radians(coordinates).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    expected = []
    for i, distances_km in enumerate(2 * 6371 * np.arcsin(np.sqrt(haversine))):
        nearest = [
            j
            for j in np.argsort(distances_km.round(6), kind="stable")
            if j != i and distances_km[j] <= 5
        ][:3]
        expected += [
            (f"b{i:06d}", rank, f"b{j:06d}", distances_km[j])
            for rank, j in enumerate(nearest, start=1)
        ]

    result = nearest_neighbors(make_points(spark, coordinates), k=3)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_nearest_place_is_selected_even_with_null_state(spark):
    gazetteer = table(
        spark,
        "place_id bigint, state string, latitude double, longitude double",
        [
            (1, "Far", 0.0, 1.0),
            (3, "Twin", 0.0, 0.5),
            (2, None, 0.0, -0.5),
            (4, "Across", 10.0, -179.9),
        ],
    )
    result = with_nearest_place(
        make_points(spark, [(0.0, 0.0), (10.0, 179.9), (0.0, 2.4), (None, 0.0)]),
        gazetteer,
    )
    matched_places = [
        row[1:] for row in rows(result, "business_id", "place_id", "state")
    ]
    assert matched_places == [(2, None), (4, "Across"), (None, None), (None, None)]


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    exact = to_pandas(run_sql(places_sql.EXACT_CUISINE_AUDIENCE, data_dir))
    joined = exact.merge(
        to_pandas(places.approx_cuisine_audience(spark, data_dir)), how="outer"
    )
    assert (
        (joined.user_estimate - joined.user_count).abs()
        <= np.maximum(2, 0.05 * joined.user_count)
    ).all()


def test_cluster_centroids_are_computed_once(spark, tmp_path):
    members = [
        (0, 36.0, -115.0),
        (0, 36.0, -115.0),
        (0, 36.3, -115.0),
        (1, 0.0, 0.0),
        (-1, 5.0, 5.0),
        (None, 7.0, 7.0),
    ]
    table(
        spark, "cluster int, latitude double, longitude double", members
    ).write.parquet(f"{tmp_path}/members")
    gazetteer = table(
        spark,
        "place_id int, state string, latitude double, longitude double",
        [(1, "NV", 36.0, -115.0)],
    )
    with executed_plans(spark) as plans:
        cities = geocode_clusters(spark.read.parquet(f"{tmp_path}/members"), gazetteer)
        assert rows(cities, "cluster", "restaurant_count", "resolved") == [
            (0, 3, True),
            (1, 1, False),
        ]
    assert len(plans.row_counts("HashAggregate", "partial_avg")) == 1
    assert sum(plans.row_counts("HashAggregate", ", avg(latitude")) == 2
