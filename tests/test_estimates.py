"""Test results with no SQL equivalent against NumPy implementations and holdout data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from blotter.plans.analysis.jobs import approx_distinct_addresses, patrol_centres
from blotter.plans.learning import forecast, jobs, segments
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    make_df,
    listed,
    report,
    write_inputs,
)

COORDINATE_COLUMNS = ["latitude", "longitude"]


def find_nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def roc_area(y_true: pd.Series, y_score: pd.Series) -> float:
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


@pytest.fixture(scope="module")
def star(sample_city) -> pd.DataFrame:
    return run_reference_sql(sample_city, "crime_star").df()


@pytest.mark.parametrize("city", ["sample_city", "odd_city"])
def test_patrol_centres_match_ten_reference_kmeans_iterations(spark, request, city):
    data_dir = request.getfixturevalue(city)
    districts = run_reference_sql(data_dir, "dim_district").df()
    facts = (
        run_reference_sql(data_dir, "located_facts")
        .df()
        .merge(districts, on="district")
    )
    points = facts[COORDINATE_COLUMNS].astype("float64")
    centroids = points.groupby(facts.area).mean()
    for _ in range(10):
        assignments = centroids.index[
            find_nearest_centres(points.to_numpy(), centroids.to_numpy())
        ]
        centroids.update(points.groupby(assignments).mean())

    sizes = assignments.value_counts().reindex(centroids.index, fill_value=0)
    assert_rows_equal(
        patrol_centres(spark, data_dir), centroids.assign(crimes=sizes).itertuples()
    )


def test_approx_distinct_addresses_within_tolerance_per_grouping_set(
    spark, sample_city, sample_store, star
):
    with_address = star.dropna(subset="rounded_street").fillna({"area": ""})
    estimates = approx_distinct_addresses(spark, sample_city, sample_store).collect()
    year_area_pairs = with_address[["report_year", "area"]].drop_duplicates()
    assert len(estimates) == len(year_area_pairs) + year_area_pairs.nunique().sum() + 1
    for row in estimates:
        group = with_address
        if "year" in row.count_scope:
            group = group[group.report_year == row.report_year]
        if "area" in row.count_scope:
            group = group[group.area == (row.area or "")]
        exact_count = len(group.drop_duplicates(["district", "rounded_street"]))
        assert row.crimes == len(group)
        assert row.addresses == pytest.approx(exact_count, rel=0.05, abs=2)


def test_arrest_scores_beat_base_rate_on_holdout_year(spark, sample_city, star, store):
    scores = jobs.predict_arrest(spark, sample_city, store.folder.path()).toPandas()
    is_holdout = star.report_year == star.report_year.max()
    holdout = star[is_holdout].merge(scores, on="crime_key", validate="one_to_one")
    training_rate = (star[~is_holdout].status <= 2).mean()

    assert len(holdout) == len(scores) == is_holdout.sum()
    assert (holdout.arrested == (holdout.status <= 2)).all()
    loss, baseline_loss = (
        log_loss(holdout.arrested, p) for p in (holdout.probability, training_rate)
    )
    assert loss < baseline_loss

    metrics = (
        store.current()
        .read(jobs.SCORECARD_QUALITY_TABLE)
        .toPandas()
        .set_index("scorer")
    )
    auc = roc_area(holdout.arrested, holdout.probability)
    assert list(metrics.loc["scorecard"]) == pytest.approx([loss, auc])
    assert list(metrics.loc["overall_rate"]) == pytest.approx(
        [baseline_loss, 0.5], rel=1e-2
    )


def test_arrest_scores_ignore_holdout_label_and_victim_sex_and_ethnicity(
    spark, tmp_path
):
    training = [report(key, "2020-01-01", status_cd="AA") for key in range(10, 40)]
    holdout = [
        report(1, status_cd="AA"),
        report(2, status_cd="IC", vict_sex="M", vict_descent="B"),
        report(3, crm_cd="9", premis_cd="9", vict_age=""),
    ]

    def score_reports(name: str, recent: list[dict]) -> list[float]:
        data_dir = write_inputs(
            tmp_path / name, reports_archive=training, reports_recent=recent
        )
        return [
            row.probability
            for row in sorted(jobs.predict_arrest(spark, data_dir).collect())
        ]

    first, second, unseen = score_reports("as_is", holdout)
    assert 0 < unseen < first == second < 1
    all_open = [{**row, "status_cd": "IC"} for row in holdout]
    assert score_reports("all_open", all_open) == [first, second, unseen]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_city, star, store):
    forecasts = jobs.forecast_monthly_crimes(
        spark, sample_city, store.folder.path()
    ).toPandas()
    months = star.report_date.dt.to_period("M")
    actual = star.groupby(["area", months]).size()
    holdout_months = pd.to_datetime(forecasts.month_start).dt.to_period("M")

    assert len(forecasts) == star.area.nunique() * 12
    assert set(holdout_months) == {months.max() - lag for lag in range(1, 13)}
    assert list(forecasts.crimes) == [
        actual.get(key, 0) for key in zip(forecasts.area, holdout_months)
    ]
    assert list(forecasts.prior_crimes) == [
        actual.get(key, 0) for key in zip(forecasts.area, holdout_months - 12)
    ]
    errors = [
        (predicted - forecasts.crimes).abs().sum()
        for predicted in (forecasts.forecast, forecasts.prior_crimes)
    ]
    assert errors[0] < errors[1]
    stored_errors = (
        store.current().read(jobs.FORECAST_ERROR_TABLE).groupBy().sum().first()
    )
    assert list(stored_errors) == pytest.approx(errors)


def test_forecast_captures_trend_and_seasonality_when_noise_is_negligible(spark):
    def crime_count(month: int) -> int:
        return int(1e9 * 1.002**month * (1 + 0.15 * np.sin(month * np.pi / 6)))

    months = [
        (n, date(2016 + n // 12, n % 12 + 1, 1), "North", crime_count(n))
        for n in range(102)
    ]
    df = make_df(spark, "n int, month_start date, area string, crimes bigint", months)
    fitted_df = df.filter("n >= 90").join(
        forecast.fit_seasonal_model(df.filter("n < 90")), "area"
    )
    predictions = fitted_df.select(
        "n", forecast.forecast_month(fitted_df.month_start)
    ).collect()

    prior_year_error = sum(
        abs(crime_count(n - 12) - crime_count(n)) for n, _ in predictions
    )
    assert (
        sum(abs(predicted - crime_count(n)) for n, predicted in predictions)
        < prior_year_error
    )


def test_holdout_months_do_not_leak_into_forecast(spark, tmp_path):
    training_days = [
        f"{year}-{month:02d}-05" for year in (2018, 2019) for month in range(1, 13)
    ] * 2
    days = [*training_days, *["2020-01-01"] * 50, "2021-01-15"]
    reports = [report(key, day) for key, day in enumerate(days)]
    data_dir = write_inputs(
        tmp_path, reports_recent=reports, reporting_districts=[listed(108)]
    )
    assert_rows_equal(
        jobs.forecast_monthly_crimes(spark, data_dir).select("forecast"), [(2.0,)] * 12
    )


def test_district_inference_is_as_accurate_as_nearest_median_baseline(
    spark, sample_city, store
):
    facts = run_reference_sql(sample_city, "located_facts").df()
    years = facts.report_date.dt.year
    is_training = (facts.district != 0) & (years < years.max())
    medians = facts[is_training].groupby("district")[COORDINATE_COLUMNS].median()
    predictions = jobs.infer_unknown_districts(
        spark, sample_city, store.folder.path()
    ).toPandas()

    assert sorted(predictions.crime_key) == sorted(facts[~is_training].crime_key)
    assert predictions.predicted_district.isin(medians.index).all()
    labelled = facts[facts.district != 0].merge(
        predictions, on=["crime_key", "district"]
    )
    baseline = medians.index[
        find_nearest_centres(
            labelled[COORDINATE_COLUMNS].to_numpy(), medians.to_numpy()
        )
    ]
    accuracy = (labelled.predicted_district == labelled.district).mean()
    assert accuracy >= (baseline == labelled.district).mean() - 0.01
    assert_rows_equal(
        store.current().read(jobs.PLACEMENT_ACCURACY_TABLE), [(len(labelled), accuracy)]
    )


def test_segments_are_compact_deterministic_and_numbered_by_lowest_district(
    spark, sample_city, star
):
    result_df = jobs.segment_districts(spark, sample_city)
    rows = result_df.toPandas().set_index("district").sort_index()
    crime_counts = pd.crosstab(star.district, star.crime_cluster).drop(index=0)
    crime_counts = crime_counts[crime_counts.sum(axis=1) >= 10]
    profiles = crime_counts.div(crime_counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(rows.segment).mean()

    assert rows.crimes.to_dict() == crime_counts.sum(axis=1).to_dict()
    assert list(rows.segment.unique()) == [1, 2, 3, 4, 5, 6]
    assigned_centroids = centroids.loc[rows.segment].to_numpy()
    assert list(rows.distance) == pytest.approx(
        list(np.linalg.norm(profiles - assigned_centroids, axis=1))
    )
    assert (
        find_nearest_centres(profiles.to_numpy(), centroids.to_numpy()) + 1
        == rows.segment
    ).mean() >= 0.98
    assert (rows.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_rows_equal(jobs.segment_districts(spark, sample_city), result_df)


def test_one_segment_per_distinct_profile_when_profiles_are_few(spark, tmp_path):
    crime_by_district = {"5": "ROBBERY", "3": "BURGLARY", "9": "BURGLARY"}
    reports = [
        report(
            f"{district}{n}", rpt_dist_no=district, crm_cd=district, crm_cd_desc=name
        )
        for district, name in crime_by_district.items()
        for n in range(10)
    ]
    result_df = jobs.segment_districts(
        spark, write_inputs(tmp_path, reports_recent=reports)
    )
    assert_rows_equal(result_df, [(3, 10, 1, 0.0), (5, 10, 2, 0.0), (9, 10, 1, 0.0)])


def test_reassigns_farthest_profile_to_empty_segment(spark):
    shares = {1: 0.0, 2: 0.1, 3: 0.9}
    rows = [
        (district, 10, ["a", "b"], [share, 1 - share], 0)
        for district, share in shares.items()
    ]
    schema = "district int, crimes int, clusters array<string>, profile array<double>, group int"
    reassigned_df = segments.reassign_outlier(make_df(spark, schema, rows), new_group=6)
    assert_rows_equal(
        reassigned_df.select("district", "group"), [(1, 0), (2, 0), (3, 6)]
    )


@pytest.mark.parametrize(
    "job, with_one_report",
    [
        (jobs.predict_arrest, [(1, False, 0.5)]),
        (jobs.infer_unknown_districts, [(1, 108, None)]),
        (jobs.forecast_monthly_crimes, []),
        (jobs.segment_districts, []),
        (patrol_centres, []),
    ],
)
def test_fitting_handles_empty_training_data(spark, tmp_path, job, with_one_report):
    assert_rows_equal(job(spark, write_inputs(tmp_path / "none")), [])
    data_dir = write_inputs(tmp_path / "one", reports_recent=[report(1)])
    assert_rows_equal(job(spark, data_dir), with_one_report)
