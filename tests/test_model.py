"""The rent model beats a mean-rent baseline on held-out listings and scores every listing."""

from __future__ import annotations

from rentlens.jobs.reports import cleaned_listings
from rentlens.plans.model import Plausible, fit_rent_model, score_listings


def test_rent_model_beats_baseline(spark, sf01):
    listings = cleaned_listings(spark, sf01)
    model = fit_rent_model(listings)
    assert model.test_rmse < 0.9 * model.baseline_rmse
    scored = score_listings(model, listings)
    assert scored.count() == listings.count()
    assert scored.where("predicted_price IS NULL OR isnan(predicted_price)").count() == 0


def test_ranges_choose_the_training_rows(spark, sf001):
    listings = cleaned_listings(spark, sf001)
    assert fit_rent_model(listings, evaluate=False, plausible=Plausible(rent=(-9, -8))).pipeline is None
    low = fit_rent_model(listings, evaluate=False, plausible=Plausible(rent=(100, 900)))
    assert score_listings(low, listings).agg({"predicted_price": "avg"}).first()[0] < 900


def test_rent_model_without_training_rows(spark, sf001):
    listings = cleaned_listings(spark, sf001).limit(0)
    model = fit_rent_model(listings)
    assert model.pipeline is None
    scored = score_listings(model, listings)
    assert scored.count() == 0 and "predicted_price" in scored.columns
