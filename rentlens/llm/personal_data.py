"""Finding and masking personal data, and terms that give a person away.

Addresses and numbers follow fixed formats. In addition, the words of the texts that have them are
weighed by information theory: a word that shares its texts with one and the same address again and
again, and is in hardly any other text of the corpus, tells whose text this is. Such a word reveals
a share of the information in the address, its pointwise mutual information with the address divided
by the address's own information. Where that share reaches a threshold, the word is masked too,
wherever it stands.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.rows import row_key
from rentlens.session import stored

#: Kind -> its format. Quantifiers do not give characters back where that cannot lead to a match,
#: and a match starts where its first run of characters does, so long texts take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a format to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SMALL_NUMBER = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Words that are weighed: letters only, and not too short.
WORD = r"\p{L}{3,}+"
#: Stands before and after every match while a text is split. No format allows it, nor what replaces it in texts.
MARK, NO_MARK = "\x01", "\x02"
TABLE_BITS = 1 << 20
#: Matches whose places are added up together.
BLOCK = 256


def find_personal_data(docs: DataFrame, min_disclosure: float = 0.8, min_contexts: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every text: `doc_id` and `spans`.

    A span has a `kind`, a `start` and an `end` (code points, the end exclusive); spans are in
    the order of kinds and then of starts. The kinds are email, ip (parts up to 255), card (16 to
    19 digits with a valid Luhn check digit), phone (8 to 15 digits) and term. A term is a word that
    reveals at least the share `min_disclosure` of the information in a find of another kind and
    is with it in `min_contexts` different texts. All its occurrences outside of email addresses
    are marked, also in texts without that find.

    Returns one row per input row. A null or empty text has no spans. Ids may be null or
    repeat; other columns are ignored.
    """
    return _found_spans(docs, min_disclosure, min_contexts, id_col, text_col).select("doc_id", "spans")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the personal data that `find_personal_data` finds in each text masked there.

    Every row gets the marks of its own text, also if ids are null or repeat. A null text stays null.
    """
    spans = _found_spans(docs, id_col=id_col, text_col=text_col).where(F.size("spans") > 0).dropDuplicates(["row_key"])
    joined = docs.join(spans, row_key(docs[id_col], docs[text_col]) == spans["row_key"], "left")
    masked = F.when(spans["spans"].isNull(), docs[text_col]).otherwise(mask(docs[text_col], spans["spans"]))
    return joined.select(*(masked.alias(c) if c == text_col else docs[c] for c in docs.columns))


def _found_spans(docs: DataFrame, min_disclosure: float = 0.8, min_contexts: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `row_key` (of id and text) and `spans`."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", row_key("doc_id", "text"))
    found = stored(_formats_found(texts), "personal-data")
    terms = _term_spans(texts, _revealing_terms(texts, found, min_disclosure, min_contexts))
    joined = found.join(terms, "row_key", "left")
    spans = [F.transform(kind, _span(kind)) for kind in FORMATS]
    return joined.select("doc_id", "row_key", F.concat(*spans, F.coalesce("terms", F.array().cast(_SPANS))).alias("spans"))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _span(kind: str):
    return lambda found: F.struct(F.lit(kind).alias("kind"), found["start"].alias("start"), found["end"].alias("end"))


def _formats_found(texts: DataFrame) -> DataFrame:
    """`doc_id`, `row_key`, for each kind what its format finds, and the `words` of texts with finds."""
    parts = {kind: F.when(F.contains("text", F.lit(HINTS[kind])) & F.col("text").rlike(pattern), split_at(pattern)) for kind, pattern in FORMATS.items()}
    found = with_places(texts.withColumn("text_key", F.xxhash64("text")), parts)
    found = found.select("doc_id", "text", "row_key", "text_key", *(F.filter(kind, _VALID[kind]).alias(kind) for kind in FORMATS))
    return found.withColumn("words", F.when(F.size(F.concat(*FORMATS)) > 0, _terms())).drop("text")


def _words() -> Column:
    """The different words of `text` outside of email addresses, as they are written."""
    rest = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", FORMATS["email"], " ")).otherwise(F.col("text"))
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), 0))


def _terms() -> Column:
    return F.array_distinct(F.transform(_words(), F.lower))


def split_at(pattern: str | Column) -> Column:
    """`text` in pieces: what is before the first match of `pattern`, the match, what is before the next, and so on."""
    return F.split(F.regexp_replace(F.replace("text", F.lit(MARK), F.lit(NO_MARK)), pattern, f"{MARK}$0{MARK}"), MARK, -1)


def with_places(df: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """`df` with a column for each of the `parts` (from `split_at`): the matches with `start`, `end` and `value`.

    Lengths are added up within blocks of matches and then over the blocks, so the time grows with the
    number of matches.
    """
    # Each step is a column of its own, since the next one looks at it several times.
    df = df.withColumns(parts)
    for step in (_pairs, _blocks, _places):
        df = df.withColumns({name: step(name) for name in parts})
    return df


def _pairs(parts: str) -> Column:
    """Every match with the length of what is before it."""
    before, values = F.filter(parts, lambda _, i: i % 2 == 0), F.filter(parts, lambda _, i: i % 2 == 1)
    pairs = F.zip_with(before, values, lambda skipped, value: F.struct(F.char_length(skipped).alias("skipped"), value.alias("value")))
    return F.coalesce(F.filter(pairs, lambda pair: pair["value"].isNotNull()), F.array().cast("array<struct<skipped:int,value:string>>"))


def _blocks(pairs: str) -> Column:
    n_blocks = F.ceil(F.size(pairs) / BLOCK).cast("int")
    numbers = F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda n: F.slice(pairs, n * BLOCK + 1, BLOCK))


def _places(blocks: str) -> Column:
    length = lambda pair: pair["skipped"] + F.char_length(pair["value"])
    lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, pair: total + length(pair)))
    nothing = F.array().cast("array<int>")
    so_far = lambda lengths: F.aggregate(lengths, F.struct(F.lit(0).alias("at"), nothing.alias("ats")), _add_length, lambda state: state["ats"])

    def placed(block: Column, at: Column) -> Column:
        ends = so_far(F.transform(block, length))
        return F.zip_with(block, ends, lambda pair, before: F.struct(
            (at + before + pair["skipped"]).alias("start"), (at + before + length(pair)).alias("end"), pair["value"].alias("value")
        ))

    return F.flatten(F.zip_with(blocks, so_far(lengths), placed))


def _add_length(state: Column, length: Column) -> Column:
    """`at` after `length` more characters, and all `ats` up to now."""
    return F.struct((state["at"] + length).alias("at"), F.concat(state["ats"], F.array(state["at"])).alias("ats"))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found["value"], "[^0-9]", "")


_VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found["value"].rlike(rf"^{SMALL_NUMBER}(\.{SMALL_NUMBER}){{3}}$"),
    "card": lambda found: F.char_length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found)),
    "phone": lambda found: F.char_length(_digits(found)).between(8, 15),
}


def _revealing_terms(texts: DataFrame, found: DataFrame, min_disclosure: float, min_contexts: int) -> DataFrame:
    """Each `term` that gives an address away."""
    values = F.array_distinct(F.transform(F.concat(*FORMATS), lambda find: F.lower(find["value"])))
    finds = found.select("text_key", F.explode(values).alias("entity")).groupBy("entity", "text_key").agg(F.count("entity").alias("copies"))
    # Only what is in several texts can have words that come back with it.
    known = finds.groupBy("entity").agg(F.count("text_key").alias("contexts"), F.sum("copies").alias("entity_uses"))
    finds = finds.join(known.where(F.col("contexts") >= min_contexts).drop("contexts"), "entity")
    words = found.where(F.size("words") > 0).select("text_key", "words").dropDuplicates(["text_key"])
    pairs = finds.join(words, "text_key").select("entity", "entity_uses", "copies", F.explode("words").alias("term"))
    pairs = pairs.groupBy("entity", "entity_uses", "term").agg(F.count("term").alias("contexts"), F.sum("copies").alias("together"))
    pairs = pairs.where(F.col("contexts") >= min_contexts)

    uses = texts.select(F.explode(_terms()).alias("term")).groupBy("term").agg(F.count("term").alias("uses"))
    n = float(max(texts.count(), 2))
    information = F.log(F.lit(n) / F.col("entity_uses"))
    mutual = F.log(F.lit(n) * F.col("together") / (F.col("uses") * F.col("entity_uses")))
    # What is in every text has no information to give away.
    revealing = pairs.join(uses, "term").where((information > 0) & (mutual >= min_disclosure * information))
    return stored(revealing.select("term").distinct(), "revealing-terms")


def _term_spans(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """`row_key` and `terms`, the spans of all revealing terms in that row's text.

    Texts are never shuffled: a fixed-size table of bits first tells, within each text, which of its
    words can be terms, and only the places of those are joined with the terms.
    """
    possible = texts.select("row_key", "text", F.filter(_words(), _in_table(revealing)).alias("possible"))
    # Email addresses are matched as a whole, so that no word is found inside them.
    pattern = F.concat(F.lit(FORMATS["email"] + r"|(?<!\p{L})(?:"), F.array_join("possible", "|"), F.lit(r")(?!\p{L})"))
    pattern = F.when(F.size("possible") > 0, pattern)
    words = with_places(possible.select("row_key", "text", pattern.alias("pattern")), {"words": split_at(F.col("pattern"))})
    # Spark would look for texts without words first, and find all places again for that, if this were a plain explode.
    words = words.select("row_key", F.explode_outer("words").alias("word")).where(~F.contains("word.value", F.lit("@")))
    words = words.select("row_key", F.lower("word.value").alias("term"), _span("term")(F.col("word")).alias("span"))
    return words.join(revealing, "term", "left_semi").groupBy("row_key").agg(F.array_sort(F.collect_set("span")).alias("terms"))


def _in_table(terms: DataFrame):
    """Whether a word can be one of the `terms`, by a table of 2^20 bits: a few are set by chance, none is missing."""
    place = lambda term: F.xxhash64(term).bitwiseAND(TABLE_BITS - 1)
    group, bit = (lambda term: F.shiftright(place(term), 6).cast("int")), (lambda term: place(term).bitwiseAND(63).cast("int"))
    bits = terms.groupBy(group(F.col("term"))).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("term")))))
    table = dict(bits.collect())
    table = F.from_json(F.lit(str([table.get(i, 0) for i in range(TABLE_BITS // 64)])), "array<long>")
    return lambda word: F.getbit(F.get(table, group(F.lower(word))), bit(F.lower(word))) == 1


def mask(text: Column | str, spans: Column | str) -> Column:
    """`text` with each of its `spans` replaced by its kind in brackets; where spans overlap, one
    mark stands for all of them."""
    text = F.col(text) if isinstance(text, str) else text
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["pieces"], F.array(F.concat(kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], marked).otherwise(state["pieces"]).alias("pieces"))

    rest = lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, begin, add, rest)).otherwise(text)
