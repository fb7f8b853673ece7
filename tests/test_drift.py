"""Test exact and approximate distribution statistics against NumPy reference implementations."""

from math import inf, nan

import numpy as np
import pytest

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.quality import drift, profiling
from tallyhouse.operators.quality.clipping import compute_sigma_clipped_bounds
from tallyhouse.operators.quality.samples import unpivot_numeric_columns
from tallyhouse.queries import drift as drift_queries
from tallyhouse.queries import quality as quality_queries
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data", ["medium_data", "odd_data", "empty_data"]
)


def generate_sample_pairs():
    rng = np.random.default_rng(4)
    pairs = {
        "stable": (rng.normal(100, 10, 5_000), rng.normal(100, 10, 5_000)),
        "shifted": (rng.normal(100, 10, 5_000), rng.normal(160, 10, 3_000)),
        "tied": (rng.poisson(1, 3_000), rng.poisson(2, 999)),
        "narrow": (1e9 + rng.integers(0, 900, 700), 1e9 + rng.integers(100, 999, 700)),
        "apart": (np.arange(100), np.arange(1_000, 1_100)),
        "equal": (np.arange(2_000), np.arange(2_000)),
        "constant": (np.full(5, 50), np.array([-inf, 50, inf])),
        "single": (np.array([3]), np.array([4])),
    }
    return pairs | {
        f"few {size}": (rng.integers(0, 30, size), rng.integers(0, 30, 9))
        for size in range(2, 25)
    }


SAMPLE_PAIRS = generate_sample_pairs()


def make_samples_df(spark, side):
    rows = [
        (name, float(value))
        for name, pair in SAMPLE_PAIRS.items()
        for value in pair[side]
    ]
    return create_local_df(spark, rows, "name string, value double")


def reference_ks(baseline, current):
    points = np.unique(np.concatenate([baseline, current]))
    cumulative_counts = [
        np.searchsorted(np.sort(sample), points, "right")
        for sample in (baseline, current)
    ]
    scaled_cdf_diffs = np.abs(
        cumulative_counts[0] * len(current) - cumulative_counts[1] * len(baseline)
    )
    return scaled_cdf_diffs.max() / len(baseline) / len(current), float(
        points[scaled_cdf_diffs.argmax()]
    )


def reference_histogram(baseline, current, bins):
    edges = np.unique(np.quantile(baseline, np.arange(bins + 1) / bins).round(6))[1:-1]
    return [
        np.bincount(np.searchsorted(edges, sample, "right"), minlength=len(edges) + 1)
        for sample in (baseline, current)
    ]


def read_numeric_values(data_dir, table, column):
    values = (
        connect_duckdb(data_dir)
        .sql(f"select {column}::double from {table}")
        .to_arrow_table()[0]
        .to_numpy()
    )
    return values[~np.isnan(values)]


@pytest.mark.parametrize("bins", [1, 4, 10, 25])
def test_histogram_and_psi_are_exact(spark, as_if_large, bins):
    expected_counts, expected_stats = [], []
    for name, (baseline, current) in SAMPLE_PAIRS.items():
        histogram = reference_histogram(baseline, current, bins)
        expected_counts += [
            (name, bin_no, *map(int, bin_counts))
            for bin_no, bin_counts in enumerate(zip(*histogram))
        ]
        baseline_freq, current_freq = (
            np.maximum(counts / counts.sum(), 1e-6) for counts in histogram
        )
        psi = float(
            (
                (current_freq - baseline_freq) * np.log(current_freq / baseline_freq)
            ).sum()
        )
        expected_stats.append(
            (
                name,
                len(baseline),
                len(current),
                psi,
                len(baseline_freq),
                float(reference_ks(baseline, current)[0]),
            )
        )
    args = make_samples_df(spark, 0), make_samples_df(spark, 1), ["name"], bins
    assert_rows(
        drift.histogram(*args).drop("lower_edge", "upper_edge"), expected_counts
    )
    assert_rows(drift.compute_drift_statistics(*args), expected_stats)
    assert_rows(drift.compute_psi(*args), [row[:-1] for row in expected_stats])


@pytest.mark.parametrize("sides", [(0, 1), (1, 0)])
def test_ks_is_symmetric_and_reports_smallest_value_at_max_distance(
    spark, as_if_large, sides
):
    actual_df = drift.compute_ks_distance(
        *(make_samples_df(spark, side) for side in sides), ["name"]
    )
    assert_rows(
        actual_df.select("name", "ks", "at_value"),
        [
            (name, *map(float, reference_ks(*pair)))
            for name, pair in SAMPLE_PAIRS.items()
        ],
    )


def test_bin_edges_are_finite_with_infinite_baseline_values(spark):
    baseline_df = unpivot_numeric_columns(
        create_local_df(spark, zip([-inf, 1, 2, 3, inf, nan]), "x double"), ["x"]
    )
    edges_df = drift.compute_bin_edges(baseline_df, ["column_name"], bins=8)
    assert_rows(
        edges_df.select("bin_no", "upper_edge"), enumerate([1, 1.5, 2, 2.5, 3, None])
    )


def test_psi_from_precomputed_counts(spark):
    def compute_psi(current_counts):
        counts_df = create_local_df(
            spark,
            zip([10, 20, 30, 40], current_counts),
            "n_baseline int, n_current int",
        )
        return drift.compute_psi_from_counts(counts_df).first().psi

    assert compute_psi([20, 40, 60, 80]) == compute_psi([0, 0, 0, 0]) == 0
    assert compute_psi([40, 30, 20, 10]) == pytest.approx(
        0.6 * np.log(4) + 0.2 * np.log(1.5)
    )


def test_approx_ks_from_summaries_is_within_tolerance_with_ties(spark):
    summaries = (
        profiling.summarize_quantiles(make_samples_df(spark, side), ["name"])
        for side in (0, 1)
    )
    actual = {
        row.name: row.ks for row in profiling.approx_ks(*summaries, ["name"]).collect()
    }
    assert actual == pytest.approx(
        {name: reference_ks(*pair)[0] for name, pair in SAMPLE_PAIRS.items()}, abs=0.005
    )


@PARAMETRIZE_DATASETS
def test_approx_ks_of_monitored_orders_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = collect_sorted_rows(drift_queries.ks_statistic(spark, data_dir))
    for approx_row, exact_row in zip(
        collect_sorted_rows(drift_queries.approx_ks_statistic(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3] and approx_row[3] == pytest.approx(
            exact_row[3], abs=0.005
        )


@PARAMETRIZE_DATASETS
def test_approx_deciles_are_within_rank_error_bound(request, spark, data):
    data_dir = request.getfixturevalue(data)
    deciles = collect_sorted_rows(
        drift_queries.approx_baseline_quantiles(spark, data_dir)
    )
    assert len(deciles) == (0 if data == "empty_data" else 27)
    for table, column, decile, n_values, edge in deciles:
        values = read_numeric_values(data_dir, table, column)
        assert n_values == len(values)
        assert (values < edge).sum() <= (decile / 10 + 0.001) * n_values + 1
        assert (values <= edge).sum() >= (decile / 10 - 0.001) * n_values - 1


@PARAMETRIZE_DATASETS
def test_profiles_report_exact_missing_counts_and_approx_distinct_counts(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    profiles = collect_sorted_rows(quality_queries.column_profile(spark, data_dir))
    connection = connect_duckdb(data_dir)
    assert len(profiles) == 16
    for table, column, n_rows, n_missing, n_distinct in profiles:
        values = connection.sql(f"select {column} from {table}").df()[column]
        assert (n_rows, n_missing) == (len(values), values.isna().sum())
        assert n_distinct == pytest.approx(
            values.nunique(), rel=0.05, abs=2 if n_rows else 0
        )


def reference_sigma_clip(values, max_rounds=50):
    inliers = values = values[np.isfinite(values)]
    if not len(values):
        return 0, 0, 0, None, None
    for n_rounds in range(1, max_rounds + 1):
        mean = inliers.mean()
        max_deviation = 3 * inliers.std()
        previous_count = len(inliers)
        inliers = inliers[np.abs(inliers - mean) <= max_deviation]
        if len(inliers) == previous_count:
            break
    return (
        len(values),
        len(inliers),
        n_rounds,
        mean - max_deviation,
        mean + max_deviation,
    )


@PARAMETRIZE_DATASETS
def test_robust_range_bounds_match_reference_sigma_clipping(request, spark, data):
    data_dir = request.getfixturevalue(data)
    bounds = collect_sorted_rows(quality_queries.robust_range_bounds(spark, data_dir))
    assert len(bounds) == 4
    for table, column, *actual in bounds:
        expected = reference_sigma_clip(read_numeric_values(data_dir, table, column))
        assert tuple(actual) == (
            expected if None in expected else pytest.approx(expected, rel=1e-10)
        )


@pytest.mark.parametrize("max_rounds", [2, 50])
def test_sigma_clipping_preserves_precision_and_respects_max_rounds(spark, max_rounds):
    columns = {
        "far from zero": 1e12 + np.arange(50) / 8,
        "constant but for outliers": np.array([0.1] * 300 + [1e15, 1e9, 1e3, inf]),
        "exactly three deviations out": np.array([0.0] * 9 + [10.0]),
    }
    column_dfs = {
        ("t", name): create_local_df(spark, zip(values.tolist()), "value double")
        for name, values in columns.items()
    }
    for _, name, *actual in collect_sorted_rows(
        compute_sigma_clipped_bounds(spark, column_dfs, max_rounds=max_rounds)
    ):
        assert tuple(actual) == pytest.approx(
            reference_sigma_clip(columns[name], max_rounds), rel=1e-13
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0] * 90 + [2.0] * 10, (100, 100, 1, 0.2, 2.0)),
        ([5.0] * 90 + [7.0] * 10, (100, 100, 1, 3.4, 7.0)),
        ([1.0, 3.0] * 50 + [1e200], (101, 100, 2, -1, 5)),
    ],
)
def test_sigma_clipping_keeps_boundary_values_and_removes_extreme_outliers(
    spark, values, expected
):
    bounds_df = compute_sigma_clipped_bounds(
        spark, {("t", "x"): create_local_df(spark, zip(values), "value double")}
    )
    assert_rows(bounds_df, [("t", "x", *expected)])
