"""Scoring texts for toxicity by a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: words, and beginnings of words, that occur almost
only in toxic ones. Its trie is intersected with Levenshtein automata: a state is a set of trie
nodes with the errors made to reach them, and states are made as words need them. Whether a
found term counts as abuse or as quotation depends on the window of words around it. A logistic
model on the counts of both turns them into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.rows import row_key, without_rows
from rentlens.session import stored

WORD = re.compile(r"[^\W_]+")
#: A term needs so many toxic documents, and this share of its documents must be toxic.
MIN_TOXIC, MIN_SHARE = 5, 0.9
#: Shortest beginning of a word that can be a term, and shortest word that may have an error.
MIN_STEM, MIN_MISSPELLED = 4, 5
#: Words on either side of a term that tell quotation from abuse.
WINDOW = 8
QUOTES = re.compile(r"[\"“”„«»]")
REPORTING = frozenset("said says wrote called quote quoted word term sagte schrieb wort dit écrit mot dijo escribió palabra".split())
FEATURES = ("abusive", "quoted", "misspelled", "share")
#: Words that a Python worker remembers before it starts afresh.
MAX_WORDS = 200_000


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_documents: int = 50_000) -> DataFrame:
    """Score every text from 0 to 1: `doc_id`, `row_key` (of id and text), `score` and `predicted` (1 from `threshold` on).

    `labels` has `id_col` and `label_col` (0 or 1) for some of `docs`. At most `fit_documents` of
    them, chosen by a hash of the id, are used for fitting, which also bounds the lexicon; all texts are scored. A null or empty
    text has no terms and gets the score of such texts. Without toxic examples every score is 0.
    Null labels are ignored, and of several labels for one id the highest holds. Ids may be null or
    repeat in `docs`; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row_key"))
    examples = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    examples = examples.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("int").alias("toxic"))
    examples = stored(examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents), "toxicity-examples")

    lexicon = learn_terms(texts.join(F.broadcast(examples), "doc_id"))
    schema = ", ".join([f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", "row_key long", *(f"{name} double" for name in FEATURES)])
    found = stored(texts.mapInArrow(_finder(lexicon), schema), "toxicity-terms")
    rows = found.join(F.broadcast(examples), "doc_id").groupBy(*FEATURES, "toxic").count().collect()
    weights = fit_logistic(np.array([row[:4] for row in rows], float).reshape(-1, 4), *np.array([row[4:] for row in rows], float).reshape(-1, 2).T)
    if weights is None:
        score = F.lit(0.0)
    else:
        margin = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights[1:])), F.lit(float(weights[0])))
        score = 1 / (1 + F.exp(-margin))
    return found.select("doc_id", "row_key", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))


def drop_toxic_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that `score_toxicity` predicts to be toxic, each by its own text."""
    toxic = score_toxicity(docs, labels, id_col=id_col, text_col=text_col).where("predicted = 1")
    return without_rows(docs, toxic.select("row_key"), id_col, text_col)


def learn_terms(examples: DataFrame) -> tuple[list[str], list[str]]:
    """The telling words of `examples` (`text`, `toxic`), and the telling beginnings of words."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    totals = (F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    counts = examples.select(F.explode(words).alias("term"), "toxic", F.lit(1).alias("documents")).groupBy("term").agg(*totals)
    lengths = F.sequence(F.lit(MIN_STEM), F.length("term"))
    stems = F.explode(F.transform(lengths, lambda n: F.substring("term", F.lit(1), n))).alias("term")
    stems = counts.where(F.length("term") >= MIN_STEM).select(stems, "toxic", "documents").groupBy("term").agg(*totals)
    telling = (F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_SHARE * F.col("documents"))
    found, beginnings = ([row["term"] for row in t.where(telling).select("term").collect()] for t in (counts, stems))
    return found, beginnings


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray | None:
    """Intercept and weights of a logistic model of rows that occur `counts` times, or None
    without a row of label 1."""
    if not counts[labels == 1].sum():
        return None
    rows = np.column_stack([np.ones(len(features)), features])
    penalty = ridge * np.eye(rows.shape[1])
    penalty[0, 0] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (counts * (labels - expected)) - penalty @ weights
        step = np.linalg.solve((rows * (counts * expected * (1 - expected))[:, None]).T @ rows + penalty, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class LexiconMatcher(dict):
    """Word -> 0 (no term), 1 (a term or its beginning) or 2 (a term with one error)."""

    def __init__(self, terms: list[str], beginnings: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends = {self._add(term) for term in terms if len(term) >= MIN_MISSPELLED}
        self.exact, self.beginnings = frozenset(terms), frozenset(beginnings)
        self.longest = max(map(len, beginnings), default=0)
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.first = self._with_omissions({(0, 0)})

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
            self.steps.clear()
        exact = word in self.exact or any(word[:n] in self.beginnings for n in range(MIN_STEM, min(len(word), self.longest) + 1))
        kind = self[word] = 1 if exact else 2 if len(word) >= MIN_MISSPELLED and self._misspelled(word) else 0
        return kind

    def _add(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.nodes[node]:
                self.nodes[node][letter] = len(self.nodes)
                self.nodes.append({})
            node = self.nodes[node][letter]
        return node

    def _misspelled(self, word: str) -> bool:
        state = self.first
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return False
        return any(node in self.ends for node, _ in state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """The trie nodes, and errors made, after one more letter of the word."""
        reached = set()
        for node, errors in state:
            if letter in self.nodes[node]:
                reached.add((self.nodes[node][letter], errors))
            if not errors:
                reached.add((node, 1))  # the letter is one too many
                reached.update((child, 1) for child in self.nodes[node].values())  # or a wrong one
        return self._with_omissions(reached)

    def _with_omissions(self, reached: set) -> frozenset:
        return frozenset(reached | {(child, 1) for node, errors in reached if not errors for child in self.nodes[node].values()})


def term_features(text: str | None, matcher: LexiconMatcher) -> tuple[float, float, float, float]:
    """The values of `FEATURES` for one text."""
    text = (text or "").lower()
    kinds = list(map(matcher.__getitem__, WORD.findall(text)))
    if not any(kinds):
        return 0.0, 0.0, 0.0, 0.0
    words = list(WORD.finditer(text))
    abusive = quoted = misspelled = 0
    for at in (i for i, kind in enumerate(kinds) if kind):
        window = words[max(at - WINDOW, 0) : at + WINDOW + 1]
        before, after = text[window[0].start() : words[at].start()], text[words[at].end() : window[-1].end()]
        if QUOTES.search(before) and QUOTES.search(after) or any(word.group() in REPORTING for word in window):
            quoted += 1
        elif kinds[at] == 1:
            abusive += 1
        else:
            misspelled += 1
    share = min(1.0, 20 * (abusive + misspelled) / len(words))
    return float(np.log1p(abusive)), float(np.log1p(quoted)), float(np.log1p(misspelled)), share


def _finder(lexicon: tuple[list[str], list[str]]):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(*lexicon)
        for batch in batches:
            rows = [term_features(text.as_py(), matcher) for text in batch.column("text")]
            columns = [pa.array(column, pa.float64()) for column in zip(*rows)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *columns], ["doc_id", "row_key", *FEATURES])

    return found
