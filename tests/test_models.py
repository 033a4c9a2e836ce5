"""Test that the models outperform naive baselines on held-out data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from reelmart.learning.recommendations import SMOOTHING
from reelmart.mart.sources import PARQUET_SCHEMAS
from reelmart.queries import models
from tests.support import Dataset, assert_same_rows

STAR_RATINGS_SQL = (
    "SELECT memberid, dvdid, starvalue FROM dvdreview WHERE starvalue BETWEEN 1 AND 5"
)
RENTED_DVDS_SQL = (
    "SELECT DISTINCT memberid, dvdid, genreid FROM rental JOIN dvd USING (dvdid)"
)
GENRE_RENTALS_SQL = """
SELECT memberid, genreid, count(DISTINCT rentalid)
FROM rental JOIN dvd USING (dvdid) JOIN genre USING (genreid) GROUP BY ALL"""
DEMAND_SQL = """
SELECT dvdid,
       count(DISTINCT rentalid) FILTER (strftime(rentalrequestdate, '%Y-%m') = '2023-06'),
       count(DISTINCT rentalid) FILTER (strftime(rentalrequestdate, '%Y-%m') = '2023-07')
FROM dvd LEFT JOIN rental USING (dvdid) GROUP BY ALL"""


def perturb_future_data(dataset, output_dir, cutoff_date):
    """Copy the dataset, altering all stock levels and the ratings and rentals on or after the cutoff date."""
    replacements = {
        "dvdreview": f"if(reviewdate >= '{cutoff_date}', 6 - starvalue, starvalue) AS starvalue",
        "rental": f"if(rentalrequestdate >= '{cutoff_date}', 1, dvdid) AS dvdid",
        "dvd": "dvdid AS dvdquantityonhand, dvdid AS dvdquantityonrent",
    }
    for table in PARQUET_SCHEMAS:
        columns = f"* REPLACE ({replacements[table]})" if table in replacements else "*"
        dataset.duck.execute(
            f"COPY (SELECT {columns} FROM {table}) TO '{output_dir}/{table}.parquet'"
        )
    return Dataset(output_dir)


@pytest.mark.parametrize(
    ("model", "start"),
    [
        (models.star_rating_model, "2023-06-01"),
        (models.dvd_recommendation_model, "2023-06-01"),
        (models.dvd_demand_forecast, "2023-07-01"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small, tmp_path, model, start
):
    def predict(dataset):
        return model(spark, str(dataset.folder)).drop("july_demand")

    assert_same_rows(
        predict(perturb_future_data(small, tmp_path, start)), predict(small)
    )


def test_every_held_out_pair_has_predicted_rating_in_valid_range(spark, dataset):
    _, rows = dataset.run(spark, models.star_rating_model)
    held_out_pairs = {
        row[:2]
        for row in dataset.fetch(f"{STAR_RATINGS_SQL} AND reviewdate >= '2023-06-01'")
    }
    assert sorted(row[:2] for row in rows) == sorted(held_out_pairs)
    assert all(1 <= row[2] <= 5 for row in rows)


def test_rating_model_outperforms_mean_baseline(spark, realistic):
    predictions = {
        row[:2]: row[2] for row in realistic.run(spark, models.star_rating_model)[1]
    }
    training_mean = np.mean(
        [
            row[2]
            for row in realistic.fetch(
                f"{STAR_RATINGS_SQL} AND reviewdate < '2023-06-01'"
            )
        ]
    )
    held_out_rows = realistic.fetch(
        f"{STAR_RATINGS_SQL} AND reviewdate >= '2023-06-01'"
    )
    model_error = np.linalg.norm(
        [row[2] - predictions[row[:2]] for row in held_out_rows]
    )
    assert model_error <= 0.93 * np.linalg.norm(
        [row[2] - training_mean for row in held_out_rows]
    )


def test_recommendations_match_brute_force_scoring(spark, dataset):
    _, rows = dataset.run(spark, models.dvd_recommendation_model)
    training_rows = dataset.fetch(
        f"{RENTED_DVDS_SQL} WHERE rentalrequestdate < '2023-06-01'"
    )
    dvd_counts = Counter(row[1:] for row in training_rows)
    genre_counts = Counter(row[2] for row in training_rows)
    rental_history = defaultdict(dict)
    recommendations = defaultdict(list)
    for member, dvd, genre in training_rows:
        rental_history[member][dvd] = genre
    for member, *recommendation in sorted(rows):
        recommendations[member].append(recommendation)
    assert set(recommendations) <= set(rental_history)
    for member, rented_dvds in rental_history.items():
        member_genre_counts = Counter(rented_dvds.values())
        scores = {
            dvd: count
            * (
                member_genre_counts[genre] / genre_counts[genre]
                + SMOOTHING / len(training_rows)
            )
            / (len(rented_dvds) + SMOOTHING)
            for (dvd, genre), count in dvd_counts.items()
            if dvd not in rented_dvds
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [rank for rank, _, _ in recommendations[member]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({dvd for _, dvd, _ in recommendations[member]}) == len(top_scores)
        assert [score for _, _, score in recommendations[member]] == pytest.approx(
            top_scores
        )
        assert [scores[dvd] for _, dvd, _ in recommendations[member]] == pytest.approx(
            top_scores
        )


def test_recommendations_are_diverse_and_outperform_random_baseline(spark, realistic):
    recommended_pairs = {
        (row[0], row[2])
        for row in realistic.run(spark, models.dvd_recommendation_model)[1]
    }
    training_pairs = {
        row[:2]
        for row in realistic.fetch(
            f"{RENTED_DVDS_SQL} WHERE rentalrequestdate < '2023-06-01'"
        )
    }
    held_out_pairs = {
        row[:2]
        for row in realistic.fetch(
            f"{RENTED_DVDS_SQL} WHERE rentalrequestdate >= '2023-06-01'"
        )
    }
    dvds = {dvd for _, dvd in training_pairs}
    rented_counts = Counter(member for member, _ in training_pairs)
    expected_random_hits = sum(
        min(1, 5 / (len(dvds) - rented_counts[member]))
        for member, dvd in held_out_pairs - training_pairs
        if member in rented_counts and dvd in dvds
    )
    assert len(recommended_pairs & held_out_pairs) >= 2.5 * expected_random_hits
    assert len({dvd for _, dvd in recommended_pairs}) >= 50


def get_profiles_and_segments(spark, dataset):
    rows = sorted(dataset.run(spark, models.member_taste_segments)[1])
    counts = pd.DataFrame(
        dataset.fetch(GENRE_RENTALS_SQL), columns=["member", "genre", "rentals"]
    )
    counts = counts.pivot(index="member", columns="genre", values="rentals").fillna(0)
    assert [row[:2] for row in rows] == list(counts.sum(axis=1).items())
    return counts.div(counts.sum(axis=1), axis=0), np.array([row[2] for row in rows])


def test_identical_profiles_share_one_of_eight_segments(spark, dataset):
    profiles, segments = get_profiles_and_segments(spark, dataset)
    assert set(segments) <= set(range(8))
    profile_vectors = list(profiles.itertuples(index=False))
    assert len(set(zip(profile_vectors, segments, strict=True))) == len(
        set(profile_vectors)
    )


def test_segments_explain_at_least_25_percent_of_variance(spark, realistic):
    profiles, segments = get_profiles_and_segments(spark, realistic)
    residuals = profiles - profiles.groupby(segments).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_every_dvd_has_actual_demand_and_valid_forecast(spark, dataset):
    _, rows = dataset.run(spark, models.dvd_demand_forecast)
    assert_same_rows([row[:3] for row in rows], dataset.fetch(DEMAND_SQL))
    assert all(0 <= row[3] < np.inf for row in rows)


def test_forecast_outperforms_previous_month_baseline(spark, realistic):
    _, june_demand, july_demand, forecast = np.array(
        realistic.run(spark, models.dvd_demand_forecast)[1]
    ).T
    assert (
        np.abs(forecast - july_demand).sum() < np.abs(june_demand - july_demand).sum()
    )
