"""How rents change for comparable homes, whatever mix of homes a month happens to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.plans.incremental import utc_day

CLASS = ("state", "region_first", "type", "beds")


def like_for_like_rent_index(listings: DataFrame) -> DataFrame:
    """Per state and month of posting, the change of rents since the month before, and an index chained from it.

    Homes with equal state, region, type and bedrooms form a class. Only classes that both months have are compared
    (`n_classes`), each with the weight that it had in the month before. Where there are none, `rent_change` is null
    and the index starts again at 100. Rents below 1 are left out.
    """
    month = F.trunc(utc_day("posted_at"), "month").alias("month")
    priced = listings.where("price >= 1 and beds is not null")
    homes = priced.groupBy(*CLASS, month).agg(F.count("price").alias("n"), F.sum("price").alias("total"))
    last = F.lag(F.struct("month", "n", "total")).over(Window.partitionBy(*CLASS).orderBy("month"))
    homes = homes.withColumn("last", last).withColumn("before", F.when(F.col("last.month") == F.add_months("month", -1), F.col("last")))
    changes = homes.groupBy("state", "month").agg(
        F.count("before").alias("n_classes"),
        (F.sum(F.col("before.n") * F.col("total") / F.col("n")) / F.sum("before.total")).alias("rent_change"),
    )
    chains = changes.withColumn("chain", F.count_if(F.col("rent_change").isNull()).over(Window.partitionBy("state").orderBy("month")))
    # A running product, as the exponential of a sum of logarithms.
    growth = F.sum(F.ln(F.coalesce("rent_change", F.lit(1.0)))).over(Window.partitionBy("state", "chain").orderBy("month"))
    return chains.select("state", "month", "n_classes", "rent_change", (100 * F.exp(growth)).alias("rent_index"))


# DuckDB statement over a view `listings` of cleaned listings.
RENT_INDEX_SQL = """, homes AS (
  SELECT state, region_first, type, beds, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS n, avg(price) AS mean
  FROM listings WHERE price >= 1 AND beds IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT h.state, h.month, count(b.n) AS n_classes, sum(b.n * h.mean) FILTER (WHERE b.n > 0) / sum(b.n * b.mean) AS rent_change
  FROM homes AS h LEFT JOIN homes AS b ON b.state = h.state AND b.region_first = h.region_first AND b.type = h.type
    AND b.beds = h.beds AND b.month = h.month - INTERVAL 1 MONTH
  GROUP BY h.state, h.month),
chains AS (SELECT *, count(*) FILTER (WHERE rent_change IS NULL) OVER (PARTITION BY state ORDER BY month) AS chain FROM changes)
SELECT state, month, n_classes, rent_change, 100 * product(coalesce(rent_change, 1)) OVER (PARTITION BY state, chain ORDER BY month) AS rent_index
FROM chains"""
