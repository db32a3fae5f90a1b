"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted level by level in counting quotient filters. Every task counts the phrases of its texts
in filters, which are then merged. A phrase can only be frequent if the phrases one word shorter in it are,
so each level first looks up whether the places of those are occupied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.quotient_filters import FILTER, as_batch, merged, packed, scrambled, summed
from rentlens.session import stored

#: Punctuation and line breaks end a piece, spaces and tabs a word.
PIECE_ENDS = b".,;:!?\n\x0b\f\r"
_PLAIN = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c for c in bytes(range(256)).lower())
#: Bytes of text that are split at a time, and phrases that one filter counts.
CHUNK_BYTES = 4 << 20
FILTER_PHRASES = 2 << 20
#: Bits of the fixed-size table of occupied places (16 MB), which each level looks up.
OCCUPIED_BITS = 27


def find_collocations(docs: DataFrame, min_uses: int = 30, max_words: int = 4, top: int = 2000, inside_percent: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` collocations of each language: `lang`, `rank`, `phrase` and the counts behind the `score`.

    A phrase has 2 to `max_words` words within a piece of text and occurs at least `min_uses` times (`a`).
    Cut in two, its parts occur `l` and `r` times; the score is 2,000,000 a / (l + r), rounded down, at the
    cut where that is lowest (the first of equals). `n` is the number of words of the language. A phrase
    is left out if a longer one contains it and is at least `inside_percent` percent as frequent. Ties in score
    go to more frequent phrases, then to the first in byte order.

    Only A-Z are lower-cased. A null text is empty and a null language `und`. Repeated rows count each
    time; ids and other columns are ignored.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    words, seed = _numbered_words(texts)
    frequent = words.where(F.col("uses") >= min_uses)
    n_words = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    # About a million words for each place, as far as a filter has so many.
    total = n_words.agg(F.sum("n")).first()[0] or 0
    n_places = 1 << min(max((total >> 20).bit_length(), 3), 16)

    levels = [frequent.select(F.array("id").alias("ids"), "uses", "id")]
    for size in range(2, max_words + 1):
        filters = texts.mapInArrow(_counted_phrases(size, seed, n_places, _occupied(levels[-1])), FILTER)
        level = filters.groupBy("place").applyInArrow(_frequent_phrases(size, min_uses), "ids array<long>, uses long, id long")
        levels.append(stored(level, f"phrases-of-{size}"))
    phrases = reduce(DataFrame.union, levels).select("ids", "uses")
    scored = _scored(_without_parts(phrases, inside_percent), phrases)

    # Phrases that can be among the first get their words; with those, ties are decided.
    names = frequent.select("id", "lang", "word")
    scored = scored.join(names.select("id", "lang"), scored["ids"][0] == names["id"]).drop("id")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    spelled = scored.select("*", F.posexplode("ids").alias("at", "id")).join(names.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(n_words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _numbered_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """Every word of every language with its number `id` and its `uses`, and the seed of the numbers.

    Numbers are 64-bit hashes. Should two words have the same one, another seed is tried.
    """

    for seed in count():
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, words, ids, codes, _ in split_texts(batches, seed):
                uses = np.bincount(codes, minlength=len(words))
                columns = [pa.array([lang] * len(words), pa.string()), words, pa.array(ids.view(np.int64)), pa.array(uses)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "uses"])

        partial = texts.mapInArrow(counted, "lang string, word string, id long, uses long")
        words = stored(partial.groupBy("lang", "word", "id").agg(F.sum("uses").alias("uses")), "word-counts")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed


def split_texts(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of one language at a time: the language, its different words, their ids, and for every word in
    the texts which of them it is and the piece it is in."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.binary())
            lang_seed = xxhash.xxh64_intdigest(lang.as_py().encode(), seed)
            chunk = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
            for start, end in zip(*(np.searchsorted(chunk, np.unique(chunk), side) for side in ("left", "right"))):
                words, pieces = split_words(texts[start:end].to_pylist())
                coded = words.dictionary_encode()
                different = coded.dictionary.cast(pa.binary()).to_pylist()
                ids = np.fromiter((xxhash.xxh64_intdigest(word, lang_seed) for word in different), np.uint64, len(different))
                yield lang.as_py(), coded.dictionary, ids, coded.indices.to_numpy(), pieces


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z lower-cased, and the number of the piece that each is in."""
    text = np.frombuffer(b"\n".join(texts).translate(_PLAIN), np.uint8)
    in_word = (text != 32) & (text != 10)
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text[in_word]))
    return words, np.searchsorted(np.flatnonzero(text == 10), starts)


def _occupied(phrases: DataFrame):
    """The places of the phrases in a table of bits. Every task gets it; its size does not grow."""
    place = F.shiftrightunsigned("id", 64 - OCCUPIED_BITS) + 1
    bits = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((1 << OCCUPIED_BITS) // 8, np.uint8)
    for part, found in bits.toLocalIterator():
        table[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table)


def _counted_phrases(size: int, seed: int, n_places: int, occupied):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_found = [], 0
        for _, _, ids, codes, pieces in split_texts(batches, seed):
            found.append(phrases_in(ids[codes], pieces, size, occupied.value))
            n_found += len(found[-1][0])
            if n_found >= FILTER_PHRASES:
                yield filtered(found)
                found, n_found = [], 0
        if n_found:
            yield filtered(found)

    def filtered(found: list) -> pa.RecordBatch:
        keys = [np.concatenate(column) for column in zip(*found)]
        return as_batch(list(packed(*summed(keys, np.ones(len(keys[0]), np.int64)), n_places)))

    return counted


def phrases_in(ids: np.ndarray, pieces: np.ndarray, size: int, occupied: np.ndarray) -> list[np.ndarray]:
    """The phrases of `size` words within a piece, scrambled, unless one of their parts is rare."""
    n = max(len(ids) - size + 1, 0)
    places = scrambled([ids[i : i + n + 1] for i in range(size - 1)]) >> np.uint64(64 - OCCUPIED_BITS)
    known = (occupied[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    at = np.flatnonzero(known[:n] & known[1 : n + 1] & (pieces[:n] == pieces[size - 1 :][:n]))
    words = [ids[at + i] for i in range(size)]
    return [scrambled(words), *words[1:]]


def _frequent_phrases(size: int, min_uses: int):
    def frequent(filters: pa.Table) -> pa.Table:
        keys, uses = merged(zip(*(column.to_pylist() for column in filters.columns)), size)
        keys, uses = [key[uses >= min_uses] for key in keys], uses[uses >= min_uses]
        ids = np.column_stack([scrambled(keys), *keys[1:]]).view(np.int64).ravel()
        ids = pa.ListArray.from_arrays(pa.array(np.arange(len(uses) + 1, dtype=np.int32) * size), pa.array(ids))
        return pa.table({"ids": ids, "uses": uses, "id": keys[0].view(np.int64)})

    return frequent


def _without_parts(phrases: DataFrame, inside_percent: int) -> DataFrame:
    """Phrases of several words, without those that mostly occur inside one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))")
    inside = phrases.where("size(ids) > 2").select(F.explode(inner).alias("ids"), "uses").groupBy("ids").agg(F.max("uses").alias("longer"))
    common = 100 * F.col("longer").cast("decimal(20)") >= inside_percent * F.col("uses").cast("decimal(20)")
    return phrases.where("size(ids) > 1").join(inside, "ids", "left").where(~F.coalesce(common, F.lit(False))).select("ids", F.col("uses").alias("a"))


def _scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """`candidates` with their lowest score and the counts `l` and `r` of the parts at that cut."""
    cuts = candidates.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", 1, F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    for side, uses in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("ids").alias(side), F.col("uses").alias(uses)), side)
    # Exact also where the product has more than 64 bits.
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
    lowest = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("ids", "a", "cut.l", "cut.r", "cut.score")
