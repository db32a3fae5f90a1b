"""Licence names and notices against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
import re

from rentlens.llm.license_scan import NAMES, NOTICES, scan_licenses

DOCS = "doc_id long, text string, words string, row string, share string, label string"


def words_of(text: str) -> list[str]:
    """ASCII letters and digits, and everything beyond ASCII."""
    text = "".join(c.lower() if c.isascii() else c for c in text)
    return re.findall("[0-9a-z\u0080-\U0010ffff]+", text)


def brute_force(text: str | None, names=NAMES, notices=NOTICES, min_percent=85):
    words = words_of(text or "")
    places, named, noticed, share = [], set(), set(), 0.0
    for phrase, label in names.items():
        phrase = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places += here
        named |= {label} if here else set()
    stride = max(len(words_of(notice)) for several in notices.values() for notice in several)
    for start in range(0, len(words), stride):
        block = set(words[start : start + 2 * stride])
        for label, several in notices.items():
            for notice in map(set, map(words_of, several)):
                if len(block & notice) >= math.ceil(len(notice) * min_percent / 100):
                    noticed.add(label)
                    share = max(share, len(block & notice) / len(notice))
    return len(words), sorted(places), sorted(named), sorted(noticed), 1.0 if places else share


def test_scan_equals_brute_force(spark):
    rng = random.Random(11)
    notices = [notice for several in NOTICES.values() for notice in several]
    common = "the of to this software under license public general granted KK İmit mit".split()
    texts = [None, "", " -- ", "MIT License", "mit-license", "MIT\nLICENSE. Apache License; apache license", "Kind mit license", "mit licenses", "license mit"]
    for _ in range(300):
        words = rng.choice(notices).split()
        for _ in range(rng.randrange(5)):  # a few words changed or lost
            words[rng.randrange(len(words))] = rng.choice(common)
        before, after = (rng.choices(common, k=rng.randrange(80)) for _ in range(2))
        texts.append(rng.choice([" ", "\n", " * "]).join(before + words + after))
    texts += ["the " * 200_000 + notices[3], texts[20], texts[20]]
    ids = [*range(len(texts) - 3), None, 5, 5]
    docs = spark.createDataFrame([(i, text, "a", "b", "c", "d") for i, text in zip(ids, texts)], DOCS)
    got = [tuple(row) for row in scan_licenses(docs).collect()]
    expected = [(i, *brute_force(text)) for i, text in zip(ids, texts)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert 100 < sum(bool(row[4]) for row in expected) < 300


def test_own_names_and_notices(spark):
    docs = spark.createDataFrame([(1, "House rules: no smoking, no pets, quiet after ten.", "", "", "", "")], DOCS)
    found = scan_licenses(docs, {"house rules": "rules"}, {"quiet": ["no smoking no pets quiet after ten"]}).first()
    assert (found["places"], found["named"], found["noticed"]) == ([0], ["rules"], ["quiet"])
    assert scan_licenses(docs, {}, {}).first()["noticed"] == []


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOCS)).collect() == []
