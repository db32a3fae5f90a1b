"""Connected components, values of large groups and homes under several ids, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentlens.operators.groups import connected_components, with_group_value
from rentlens.plans.reposts import _fingerprint, reposted_homes


def smallest_reachable(nodes, links) -> dict:
    """Every node's smallest reachable node."""
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


LINKS = {
    "random": [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(260)],
    "chain": [(i, i + 1) for i in range(0, 300)],
    "star": [(7, i) for i in range(8, 3000)] + [(3, 2999)],
}


@pytest.mark.parametrize("links", LINKS.values(), ids=LINKS)
def test_components_match_union_find(spark, links):
    nodes = {node for link in links for node in link}
    expected = {node: least for node, least in smallest_reachable(nodes, links).items() if node != least}
    table = spark.createDataFrame([*links, links[0], (None, 5), (5, None)], "a long, b long")
    assert dict(connected_components(table).collect()) == expected


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_row_gets_the_value_of_its_whole_group(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).cast("string").alias("k"), "id")
    got = with_group_value(rows, "k", "id", "n", F.count("id"), F.sum).groupBy("k", "n").count().collect()
    assert sorted(map(tuple, got)) == [("false", 3333, 3333), ("true", 1667, 1667)]


def test_homes_match_union_find(spark):
    # Made-up listings: few different pictures and descriptions, in varying case and spacing.
    rng = random.Random(4)
    pictures, words = [None, "", *(f"p{i}" for i in range(150))], [None, "", " \n", *(f"nice flat {i}" for i in range(150))]
    rows = [(i, rng.choice(pictures), rng.choice(words)) for i in range(200)]
    written = [(i, p, w and rng.choice([w, w.upper(), f"  {w}\n", w.replace(" ", "\t\r\n ")])) for i, p, w in rows]
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and ((a[1] and a[1] == b[1]) or ((a[2] or "").strip() and a[2] == b[2]))]
    home = smallest_reachable(range(200), links)
    sizes = list(home.values())
    got = reposted_homes(spark.createDataFrame(written, "id long, image_url string, description string"))
    assert sorted(map(tuple, got.collect())) == [(i, home[i], sizes.count(home[i])) for i in range(200)]


def test_texts_are_shuffled_as_sixteen_bytes(spark):
    texts = spark.createDataFrame([("a",), ("long text " * 99,), ("",), (None,)], "text string")
    prints = texts.select(_fingerprint("picture", F.col("text")), _fingerprint("description", F.col("text"))).collect()
    assert [[p and len(p) for p in row] for row in prints] == [[16, 16], [16, 16], [None, None], [None, None]]
    assert len({bytes(p) for row in prints[:2] for p in row}) == 4
