"""Homes that are advertised under several listing ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.groups import connected_components, with_group_value


def reposted_homes(listings: DataFrame) -> DataFrame:
    """Each listing's home: `id`, `home_id` (the home's smallest id) and `n_listings` (how many ids it has).

    `listings` has one row per id. Two of them show the same home if they have the same picture (`image_url`), or the
    same description apart from letter case and white space; null and empty ones match nothing. Matches carry over, so
    a home reposted again and again stays one home although its first and last listing may have nothing in common.
    """
    description = F.btrim(F.regexp_replace(F.lower("description"), r"[ \t\r\n]+", " "))
    shown = F.explode(F.array(_fingerprint("picture", F.col("image_url")), _fingerprint("description", description)))
    shown = with_group_value(listings.select("id", shown.alias("shown")), "shown", "id", "first_id", F.min("id"), F.min)
    links = shown.where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    homes = listings.select("id").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    homes = homes.select("id", F.coalesce("component", "id").alias("home_id"))
    return with_group_value(homes, "home_id", "id", "n_listings", F.count("id"), F.sum).select("id", "home_id", "n_listings")


def _fingerprint(kind: str, text: Column) -> Column:
    """Sixteen bytes that stand for a text in joins, so that long ones are not shuffled; null for an empty one."""
    return F.when(text != "", F.unhex(F.left(F.sha2(F.concat(F.lit(f"{kind}:"), text), 256), F.lit(32))))
