"""Top scores, toxicity and personal data on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np

from rentlens.llm.personal_data import find_personal_data, mask, mask_personal_data
from rentlens.llm.top_scores import top_scores
from rentlens.llm.toxicity import LexiconMatcher, score_toxicity

VECTORS = "vec_id long, embedding array<float>, score int, rank int"


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 12)) / 4).astype(np.float32)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0, 0), (901, [None] * 12, 0, 0), (902, [float("nan")] * 12, 0, 0), (None, [1.0] * 12, 0, 0), (904, [float("inf")] * 12, 0, 0)]
    got = top_scores(spark.createDataFrame(rows, VECTORS), "vec_id % 20 = 0", k=5).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected
    assert top_scores(spark.createDataFrame(rows[:3], VECTORS), "vec_id = 0").count() == 2
    assert top_scores(spark.createDataFrame([], VECTORS), "vec_id = 0").count() == 0


def test_lexicon_finds_words_with_one_error():
    matcher = LexiconMatcher(["grumbus"], ["zorp"])  # invented insults
    assert [matcher[w] for w in ("grumbus", "grumbu", "grumbuus", "grambus", "gurmbs", "zorpling", "table")] == [1, 2, 2, 2, 0, 1, 0]


def _one_error_apart(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced turns `a` into `b`, or none."""
    left_out = {a[:i] + a[i + 1 :] for i in range(len(a))}
    put_in = any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    return a == b or b in left_out or put_in or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_misspelled_words_equal_plain_edit_distance():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abc", k=rng.randrange(5, 9)))
    terms = [word() for _ in range(12)]
    matcher = LexiconMatcher(terms, [])
    for candidate in {word() for _ in range(3000)}:
        expected = 1 if candidate in terms else 2 if any(_one_error_apart(candidate, term) for term in terms) else 0
        assert matcher[candidate] == expected, candidate


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    neutral = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(400):  # invented insults mark the toxic texts
        words = rng.choices(neutral, k=30)
        if i % 4 == 0:
            words[3:5] = rng.choices(["grumbus", "flobbert", "snizzle"], k=2)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 4 == 0), 1))
    rows += [(500, None, 0.5), (501, "", 0.5), (None, "word1", 0.5), (502, "you grumbuss and flobbert", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    table = spark.createDataFrame(labels + [(1, None, 1), (None, 1, 1)], "doc_id long, toxic int, score int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, table.where("doc_id < 300")).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["predicted"] == int(i % 4 == 0) for i in range(400)) and got[502]["predicted"] == 1 and got[500]["predicted"] == 0
    assert {r["score"] for r in score_toxicity(docs, table.where("false")).collect()} == {0.0}


FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    luhn = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": all(int(x or 0) < 256 for x in found.split(".")) if kind == "ip" else False,
        "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_formats_equal_plain_patterns(spark):
    rng = random.Random(3)  # made-up addresses and numbers
    parts = ["a@b.c", "x", "@", ".", "1", "25", "255.", "256", "+1", "(", "-", " ", "4111111111111111", "4111 1111-1111 1111", "é", "\U0001f600", "_", "\n", "+49 30 123"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(2000)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for row in find_personal_data(docs, min_contexts=10**6).collect():
        text = texts[row["doc_id"]] or ""
        expected = [(kind, m.start(), m.end()) for kind, p in FORMATS.items() for m in re.finditer(p, text) if _valid(kind, m.group())]
        assert [tuple(s) for s in row["spans"]] == expected


def test_revealing_terms_are_found_and_masked(spark):
    # A made-up nickname that only ever stands beside one made-up address.
    rows = [(i, f"note {'abcdefghij'[i] * 4} from Zanzibo at zz@example.org, thanks") for i in range(5)]
    rows += [(i, "note from someone at work, thanks") for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs)
    masked = {r[0]: r[1] for r in docs.join(found, "doc_id").select("doc_id", mask("text", "spans")).collect()}
    assert masked[0] == "note aaaa from [TERM] at [EMAIL], thanks"
    assert masked[10] == rows[5][1]
    assert find_personal_data(docs.where("false")).count() == 0


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # A made-up name far from its made-up address, which stands in a footer that is always the same.
    far = "and so on " * 30
    rows = [(i, f"Zanzibo {'abcdefghij'[i] * 4} {far}write to zanz@example.org") for i in range(5)]
    rows += [(i, f"{far}write to someone at work") for i in range(10, 400)] + [(500, "ask ZANZIBO, not Zanzibos")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r[0]: r[1] for r in docs.join(find_personal_data(docs), "doc_id").select("doc_id", mask("text", "spans")).collect()}
    expected = {i: text.replace("Zanzibo ", "[TERM] ").replace("zanz@example.org", "[EMAIL]") for i, text in rows}
    assert masked == expected | {500: "ask [TERM], not Zanzibos"}


def test_long_texts_with_very_many_finds(spark):
    # Made-up numbers and addresses.
    rows = [(1, "".join(f"{n} and " for n in range(100_000))), (2, "".join(f"a{n}@example.org, " for n in range(20_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {row["doc_id"]: row["spans"] for row in find_personal_data(docs).collect()}
    assert spans[1] == [] and len(spans[2]) == 20_000
    assert all(rows[1][1][s["start"] : s["end"]] == f"a{n}@example.org" for n, s in enumerate(spans[2]))
    masked = {row["doc_id"]: row["text"] for row in mask_personal_data(docs).collect()}
    assert masked == {1: rows[0][1], 2: "[EMAIL], " * 20_000}


def test_every_row_is_masked_by_its_own_text(spark):
    # Made-up addresses in rows with equal and missing ids, beside columns with names used inside.
    rows = [(1, "write to a@example.org", "x", "y"), (1, "or to bb@example.org now", "x", "y"), (None, "c@example.org", "x", "y"), (2, None, "x", "y"), (1, "write to a@example.org", "z", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row_key string")
    expected = [(1, "write to [EMAIL]", "x", "y"), (1, "or to [EMAIL] now", "x", "y"), (None, "[EMAIL]", "x", "y"), (2, None, "x", "y"), (1, "write to [EMAIL]", "z", "y")]
    assert sorted(map(tuple, mask_personal_data(docs).collect()), key=str) == sorted(expected, key=str)
