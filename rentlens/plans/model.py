"""Rent estimates: a regression of asking rent on listing attributes, trained with Spark ML.

Features are the listing's state, region key and property type (one-hot encoded, unseen
values in their own slot), floor area, bedrooms, bathrooms and the two pet flags.
Training uses cleaned listings whose rent and floor area are plausible, so posted
placeholders such as 0, -1 or 99999 do not pull the fit; every cleaned listing is then
scored. Fitting is data-parallel (each iteration aggregates gradient statistics across
tasks), so the training set is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.columns import REGION_KEY

CATEGORICAL = ("state", REGION_KEY, "type")
NUMERIC = ("sqfeet", "beds", "baths", "cats_allowed", "dogs_allowed")


@dataclass(frozen=True)
class Plausible:
    """What the model believes of a listing.

    Rows are trained on if their monthly `rent` (dollars) and floor area `sqfeet` lie within these
    ranges. When any row is scored, its floor area is moved into the range, and bedrooms and
    bathrooms above `rooms` count as that many.
    """

    rent: tuple[float, float] = (100, 20000)
    sqfeet: tuple[float, float] = (100, 20000)
    rooms: float = 10


@dataclass(frozen=True)
class RentModel:
    """A fitted rent model and the held-out error it reached; no pipeline without training rows."""

    pipeline: PipelineModel | None
    plausible: Plausible = Plausible()
    test_rmse: float | None = None
    baseline_rmse: float | None = None


def trainable(plausible: Plausible) -> Column:
    """True for rows whose rent and floor area are within the plausible ranges."""
    return F.col("price").between(*plausible.rent) & F.col("sqfeet").between(*plausible.sqfeet)


def _features(listings: DataFrame, plausible: Plausible) -> DataFrame:
    """Numeric features as doubles, floor area clipped to its plausible range."""
    lo, hi = plausible.sqfeet
    return listings.withColumns(
        {
            "f_sqfeet": F.least(F.greatest(F.col("sqfeet").cast("double"), F.lit(float(lo))), F.lit(float(hi))),
            "f_beds": F.least(F.col("beds").cast("double"), F.lit(float(plausible.rooms))),
            "f_baths": F.least(F.col("baths").cast("double"), F.lit(float(plausible.rooms))),
            "f_cats": (F.col("cats_allowed") == 1).cast("double"),
            "f_dogs": (F.col("dogs_allowed") == 1).cast("double"),
            "label": F.col("price").cast("double"),
            # Category values become feature names, which may not be empty; '' is a valid key.
            **{f"c_{c}": F.concat(F.lit("="), F.col(c)) for c in CATEGORICAL},
        }
    )


def rent_pipeline(reg_param: float = 0.1) -> Pipeline:
    """Indexing, one-hot encoding, imputing and a linear regression, as one pipeline."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    numeric = ["f_sqfeet", "f_beds", "f_baths", "f_cats", "f_dogs"]
    imputed = [f"{c}_imp" for c in numeric]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=[f"c_{c}" for c in CATEGORICAL], outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=encoded + imputed, outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_price",
                             regParam=reg_param, elasticNetParam=0.0, maxIter=50),
        ]
    )


def split_by_listing(listings: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train and test rows split by a hash of the listing id, so sightings of one listing stay together."""
    cut = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1000)) < F.lit(int(test_share * 1000))
    return listings.where(~cut), listings.where(cut)


def _rmse(scored: DataFrame, prediction: Column) -> float:
    return scored.select(F.sqrt(F.avg(F.pow(F.col("label") - prediction, 2)))).first()[0]


def fit_rent_model(listings: DataFrame, evaluate: bool = True, plausible: Plausible = Plausible()) -> RentModel:
    """Fit on plausible rows; with `evaluate`, report held-out RMSE and a mean-rent baseline."""
    rows = _features(listings.where(trainable(plausible)), plausible)
    if rows.isEmpty():
        return RentModel(None, plausible)
    if not evaluate:
        return RentModel(rent_pipeline().fit(rows), plausible)
    train, test = split_by_listing(rows)
    model = rent_pipeline().fit(train)
    scored = model.transform(test)
    mean_rent = train.select(F.avg("label")).first()[0]
    return RentModel(
        model,
        plausible,
        test_rmse=_rmse(scored, F.col("predicted_price")),
        baseline_rmse=_rmse(scored, F.lit(mean_rent)),
    )


def score_listings(model: RentModel, listings: DataFrame) -> DataFrame:
    """Every listing with its rent estimate (NULL when there was nothing to learn from)."""
    if model.pipeline is None:
        scored = listings.withColumn("predicted_price", F.lit(None).cast("double"))
    else:
        scored = model.pipeline.transform(_features(listings, model.plausible))
    return scored.select("id", "scraped_at", "state", REGION_KEY, "type", "price", "predicted_price")
