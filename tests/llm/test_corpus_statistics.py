"""Collocations and filter interactions against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from rentlens.llm.collocations import find_collocations
from rentlens.llm.filter_audit import contained, filter_interactions, quality_failures, union
from rentlens.llm.quotient_filters import merged, packed, scrambled, summed

DOCS = "doc_id long, text string, lang string, words string, uses int, range string, E string"
LABELS = "doc_id long, quality int, toxic int, part string"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, "y", "z") for row in rows], DOCS)


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Texts of few different words, so that phrases come back; with odd rows among them."""
    rng = random.Random(seed)
    words = ["Rent", "rent", "a", "flat", "in", "Élan", "élan", "b c", "\x00", "the", "house"]
    rows = [
        (i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None, "und"]))
        for i in range(n)
    ]
    return rows + [(n, None, "en"), (n + 1, "", ""), (n + 2, " . ", "de"), (None, "rent a flat", "en"), rows[0], (n + 3, "rent a flat " * 2000, "en")]


def brute_force_collocations(rows, min_uses=30, top=2000, max_words=4):
    uses, total = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(A_TO_Z)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counter = uses.setdefault(lang, Counter())
            counter.update(tuple(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, counter in uses.items():
        candidates = {p: a for p, a in counter.items() if len(p) > 1 and a >= min_uses}
        longer = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        ranked = []
        for p, a in candidates.items():
            if p not in longer or 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (counter[p[:k]] + counter[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), a, counter[p[:k]], counter[p[k:]]))
        for rank, (score, _, phrase, a, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("top", [3, 2000])
def test_collocations_equal_brute_force(spark, top):
    rows = made_up_texts(1, 300)
    got = find_collocations(documents(spark, rows), min_uses=5, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_force_collocations(rows, min_uses=5, top=top)
    assert len(expected) > 5 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_collocations_of_an_empty_table(spark):
    assert find_collocations(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [2, 4])
def test_merged_filters_hold_every_sequence_and_count(n_words):
    rng = np.random.default_rng(n_words)
    words = rng.integers(0, 1 << 64, 50, np.uint64)
    shards, expected = [], Counter()
    for _ in range(3):
        rows = words[rng.integers(0, 50, (30_000, n_words)) // 17]
        expected.update(map(tuple, rows.tolist()))
        keys = [scrambled(list(rows.T)), *rows.T[1:]]
        shards.append(list(packed(*summed(keys, np.ones(len(rows), np.int64)), 8)))
    got = {}
    for place in range(8):
        rows = [row for shard in shards for row in shard if row[0] == place]
        if rows:
            keys, counts = merged(rows, n_words)
            got.update(zip(zip(scrambled(keys).tolist(), *(key.tolist() for key in keys[1:])), counts.tolist()))
    assert got == expected and max(got.values()) > 255


def test_sequences_that_share_their_first_number_stay_apart():
    keys = [np.array([7, 7, 7, 1], np.uint64), np.array([2, 1, 2, 5], np.uint64)]
    keys, counts = summed(keys, np.ones(4, np.int64))
    assert sorted(zip(*(key.tolist() for key in keys), counts.tolist())) == [(1, 5, 1), (7, 1, 1), (7, 2, 2)]


def failed_filters(rows) -> dict[int, tuple[str, str]]:
    first = {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(text or "", i)
    failed = {}
    for i, text, part in rows:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        conditions = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        if i is not None:
            failed[i] = part or "", "".join(name for name, fails in conditions.items() if fails)
    return failed


def brute_force_interactions(rows, labels):
    failed, found = failed_filters(rows), []
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    for part in {part for part, _ in failed.values()}:
        inside = {i: fails for i, (p, fails) in failed.items() if p == part}
        removed_over_all = Counter()
        steps = []
        for order in permutations("ABCDE"):
            left = set(inside)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in inside[i]}
                left -= removed
                removed_over_all[name] += len(removed)
                fails = sum(name in f for f in inside.values())
                unique = sum(name == f for f in inside.values())
                steps.append((name, (part, "".join(order), step, len(left), len(removed), fails - len(removed), unique, len(removed & good), len(removed & toxic))))
        found += [(*row, removed_over_all[name]) for name, row in steps]
    return found


def test_filter_interactions_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["W", "A$B", "|"]
    rows = [(i * 5000, " ".join(rng.choices(words[rng.randrange(400) :], k=rng.choice([5, 150, 200, 500]))), rng.choice(["en", "fr", None])) for i in range(120)]
    rows += [(7 + i * 20_000, rows[3][1], "en") for i in range(30)]  # one text again and again
    rows += [(1, None, "en"), (2, "", ""), (3, " \t", "de"), (None, "without an id", "en"), rows[0], (4, "x " * 100_000, "en")]
    labels = [(row[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for row in rows[:100]] + [(None, 1, 1), (-5, 1, 1)]
    failures = quality_failures(documents(spark, rows))
    got = filter_interactions(failures, spark.createDataFrame([(*row, "x") for row in labels], LABELS))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_interactions(rows, labels))


def test_filter_interactions_of_empty_tables(spark):
    assert filter_interactions(quality_failures(documents(spark, [])), spark.createDataFrame([], LABELS)).collect() == []


def test_posting_lists_equal_sets():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 40, rng.integers(0, 30))) for _ in range(2))
        assert union(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
        assert a[contained(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})
