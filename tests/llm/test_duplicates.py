"""Near duplicates, repeated lines and fingerprints on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm.near_duplicates import near_duplicate_groups, shingle_set
from rentlens.llm.repeated_lines import remove_repeated_lines, selected_lines
from rentlens.llm.winnowing import add_fingerprints, likeness
from rentlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_shingles string, component string, _matches string"


def table(spark, texts):
    """Documents with clashing names of columns that the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts], SCHEMA)


def family(seed: int, copies: int) -> list[str]:
    """Made-up texts that differ from a common one in a few words."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    texts = []
    for _ in range(copies):
        words = base[:]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    return texts


def brute_force_components(texts: dict[int, str], percent: int) -> dict[int, int]:
    sets = {i: set(shingle_set(text).tolist()) for i, text in texts.items()}
    label = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    texts = [text for seed in range(12) for text in family(seed, 9)]
    texts += ["", "   ", "one two", "ONE two", "one two three", "a " * 3000, "A " * 2000]
    docs = dict(enumerate(texts, start=5))
    got = near_duplicate_groups(table(spark, docs.items()), percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force_components(docs, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_nulls_and_repeated_rows(spark):
    rows = [(1, None), (2, None), (None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "A b  c")]
    got = sorted((tuple(r) for r in near_duplicate_groups(table(spark, rows)).collect()), key=str)
    assert got == [(1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (None, 1, None, True)]
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 40)}


PASSAGE = "The quick brown fox jumps over the lazy dog near the old mill. It then runs along the river bank until the sun is down.\nNobody in the village has ever seen it come back before the next morning.\n"


def test_repeated_passages_go_where_they_occur_later(spark):
    rows = [
        (7, "First own words here. " + PASSAGE + "End one."),
        (8, PASSAGE + "Something new at the end."),
        (9, "Own start.\n" + PASSAGE + PASSAGE),
        (10, "Own start."),
        (11, PASSAGE),
        (12, None),
        (13, ""),
        (None, PASSAGE),
    ]
    docs = table(spark, rows)
    got = remove_repeated_lines(docs, min_words=30)
    assert got.columns == docs.columns
    expected = dict(rows) | {8: "Something new at the end.", 9: "Own start.\n", 11: ""}
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_a_common_sentence_does_not_hide_the_passage_around_it(spark):
    """Earlier documents have each sentence of the passage, but in other contexts."""
    sentences = [line + "." for line in PASSAGE.replace("\n", " ").split(". ")[:-1]]
    contexts = [" ".join(f"w{i}x{n}" for n in range(20)) + ". " for i in range(24)]
    rows = [(i, context + sentences[i % 3]) for i, context in enumerate(contexts)]
    rows += [(30, "One start. " + PASSAGE + "One end."), (31, "Other start. " + PASSAGE + "Other end.")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, rows), min_words=30).collect()}
    assert got == dict(rows) | {31: "Other start. Other end."}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{i}" for _ in range(rng.randrange(1, 6))) + ". " for i in range(4)]
    docs = {i: [rng.choice(lines) for _ in range(rng.randrange(12))] for i in range(40)}
    seen, expected = set(), {}
    for i, text in docs.items():
        gone = set()
        for start, end in combinations(range(len(text) + 1), 2):
            passage = "".join(text[start:end])
            if len(passage.split()) >= 12:
                if passage in seen:
                    gone.update(range(start, end))
                seen.add(passage)
        expected[i] = "".join(line for at, line in enumerate(text) if at not in gone)
    rows = [(i, "".join(text)) for i, text in docs.items()]
    got = remove_repeated_lines(table(spark, rows), min_words=12).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected


def test_every_window_selects_its_least_line():
    rng = random.Random(9)
    for _ in range(300):
        n = rng.randrange(30)
        hashes = np.array([rng.choice([5, 7, 9, 11, 2**63 + 3]) for _ in range(n)], np.uint64)
        words, text = np.array([rng.choice([0, 1, 2, 5, 9]) for _ in range(n)], int), np.array(sorted(rng.randrange(4) for _ in range(n)), int)
        rows = zip(*(column.to_pylist() for column in selected_lines(hashes, words, text, min_words=8)))
        windows = [(t, line, *window) for t, line, *lists in rows for window in zip(*lists)]
        expected = set()
        for t in range(4):
            own = words[text == t]
            enough = {(a, b) for a, b in combinations(range(len(own) + 1), 2) if own[a:b].sum() >= 8}
            expected |= {(t, a, b) for a, b in enough if (a + 1, b) not in enough and own[a] or (a, b - 1) not in enough and own[b - 1]}
        assert {(t, a, b) for t, _, a, b, _ in windows} <= expected
        for t, line, a, b, _ in windows:
            assert line is None or line == min(hashes[text == t][a:b]).astype(np.int64)


def test_fingerprints(spark):
    long = " ".join(family(3, 1))
    rows = [(1, long), (2, long.upper()), (3, "some other words " + long), (4, None), (5, "word"), (6, "日本語のテキスト"), (7, "x" * 100_000)]
    prints = add_fingerprints(table(spark, rows), {"text": "print"})
    got = {r["doc_id"]: r["print"] for r in prints.collect()}
    assert got[1] == got[2] and got[4] == [] and len(got[5]) == 1 and got[6] and got[7]
    # A shared run of units selects the same hashes, three units further on.
    inner = {(s >> 31, 2**31 - 1 - s % 2**31 + 3) for s in got[1]}
    assert inner <= {(s >> 31, 2**31 - 1 - s % 2**31) for s in got[3]}
    pairs = prints.select("doc_id", "print").join(prints.where("doc_id = 1").select(F.col("print").alias("other")))
    near = {r[0]: r[1] for r in pairs.select("doc_id", likeness("print", "other")).collect()}
    assert near[1] == near[2] == 1 and near[3] > 0.9 and near[4] == near[5] == 0
