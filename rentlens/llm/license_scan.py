"""Finding licences in texts, by their names and by the notices that go with them.

Names are phrases that must stand word for word. Notices are found by an exact set-similarity join: a
text matches where a block of it contains a large enough share of a notice's words. All words of the
notices are put in one order, from the rarest in the corpus to the most common. A block that has enough of a
notice must have one of its first few words (the prefix), so only blocks with such a word are looked at, and only
while their length and the places of that word in both orders leave room for enough further ones.

Everything is built from column expressions and joins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored

#: Phrase -> licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Licence -> the notices that authors put in their files.
NOTICES = {
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}
#: What stands between words, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, list[str]] = NOTICES, min_percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that every text names or has a notice of.

    Returns one row per input row: `doc_id`, `n_words`, `places` (the first word of every name, by its number
    from 0), `named` and `noticed` (sorted licences) and `score`: 1 with a name, else the largest share of a
    notice's different words that a block has, if it is at least `min_percent` percent, else 0. A block is
    twice as long as the longest notice and begins where the one before it is half over, so a notice is
    always whole in one. Words are ASCII letters and digits and all other characters beyond ASCII; only A-Z are
    lower-cased. A null or empty text has no words. Ids may be null or repeat; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    notices = [(label, _words_of(notice)) for label, several in notices.items() for notice in several]
    stride = max((len(words) for _, words in notices), default=1)
    in_order = _rarest_first(texts, sorted({word for _, words in notices for word in words}))
    rank = {word: i for i, word in enumerate(in_order)}
    sorted_notices = [(label, sorted(set(words), key=rank.get)) for label, words in notices]
    needed = [math.ceil(len(words) * min_percent / 100) for _, words in sorted_notices]
    prefixes = [
        (word, place, n, label, words, need)
        for n, ((label, words), need) in enumerate(zip(sorted_notices, needed))
        for place, word in enumerate(words[: len(words) - need + 1])
    ]
    rare = sorted({prefix[0] for prefix in prefixes})

    phrases = {tuple(_words_of(phrase)): label for phrase, label in names.items()}
    telling = F.array(*map(F.lit, sorted({*rare, *(phrase[-1] for phrase in phrases)}))).cast("array<string>")
    # Lower-casing A-Z alone is slow, so most texts are ruled out first. Their words are as many either way.
    read = texts.withColumn("words", _words(F.lower("text")))
    read = read.withColumn("n_words", F.size("words").cast("long"))
    read = read.withColumn("words", F.when(F.arrays_overlap("words", telling), _words(F.translate("text", _UPPER, _LOWER))))
    read = read.withColumn("at", _blocks_with(rare, stride))
    found = {f"named_{i}": _places(phrase) for i, phrase in enumerate(phrases)}
    blocks = F.transform("at", lambda at: F.array_intersect(F.array(*map(F.lit, in_order)).cast("array<string>"), F.slice("words", at * stride + 1, 2 * stride)))
    read = stored(
        read.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", blocks.alias("blocks"), *(c.alias(name) for name, c in found.items())),
        "license-words",
    )

    prefixes = docs.sparkSession.createDataFrame(prefixes, "word string, place int, notice int, label string, notice_words array<string>, need int")
    noticed = _notices_in(read.select("row", F.explode("blocks").alias("block")), prefixes)
    noticed = noticed.groupBy("row").agg(F.array_sort(F.collect_set("label")).alias("noticed"), F.max("share").alias("share"))
    places = F.array_sort(F.concat(F.array().cast("array<int>"), *found))
    named = F.array(*(F.when(F.size(name) > 0, F.lit(label)) for name, label in zip(found, phrases.values()))).cast("array<string>")
    result = read.select("row", "doc_id", "n_words", places.alias("places"), F.array_sort(F.array_distinct(F.array_compact(named))).alias("named"))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return result.join(noticed, "row", "left").select(
        "doc_id", "n_words", "places", "named", F.coalesce("noticed", F.array().cast("array<string>")).alias("noticed"), score.alias("score")
    )


def _words_of(phrase: str) -> list[str]:
    return [word for word in re.split(BETWEEN_WORDS, phrase.translate(str.maketrans(_UPPER, _LOWER))) if word]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _rarest_first(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of the notices by the number of texts that have them."""
    present = F.array_intersect(_words(F.lower("text")), F.array(*map(F.lit, vocabulary)).cast("array<string>"))
    uses = dict(texts.select(F.explode(present).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (uses.get(word, 0), word))


def _blocks_with(words: list[str], stride: int) -> Column:
    """The numbers of the blocks that have one of the `words`."""
    number = lambda i: F.floor(i / stride).cast("int")
    blocks = F.transform("words", lambda word, i: F.when(word.isin(words), F.array(number(i) - 1, number(i))))
    return F.filter(F.array_distinct(F.flatten(F.array_compact(blocks))), lambda at: at >= 0) if words else F.array().cast("array<int>")


def _places(phrase: tuple[str, ...]) -> Column:
    """Where the words of the `phrase` stand in a row."""
    def start(word: Column, i: Column) -> Column:
        same = word == phrase[0]
        for j, other in enumerate(phrase[1:], 1):
            same &= F.get("words", i + j) == other
        return F.when(same, i)

    return F.coalesce(F.array_compact(F.transform("words", start)), F.array().cast("array<int>"))


def _notices_in(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """`row`, `label` and `share` of the notices in blocks, whose words are ordered from the rarest on."""
    placed = blocks.select("row", "block", F.posexplode("block").alias("block_place", "word"))
    met = placed.join(prefixes, "word")
    # As many words as can be shared before, at and after the one that is.
    room = F.least("place", "block_place") + F.least(F.size("notice_words") - F.col("place"), F.size("block") - F.col("block_place"))
    candidates = met.where((F.size("block") >= F.col("need")) & (room >= F.col("need")))
    shared = candidates.withColumn("shared", F.size(F.array_intersect("block", "notice_words")))
    return shared.where(F.col("shared") >= F.col("need")).select("row", "label", (F.col("shared") / F.size("notice_words")).alias("share"))
