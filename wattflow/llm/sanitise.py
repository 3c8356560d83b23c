r"""Personal data: fixed patterns, and words that give a person away.

E-mail addresses, IP addresses, card and telephone numbers are found by
pattern.  Around each such entity, the words of its context are candidates: the
corpus tells how often a word stands beside that entity and how often anywhere.
What a word reveals is its mutual information with the entity, as a share of the
entity's own information (1: who sees the word knows the entity).  The estimate is
smoothed, so a single meeting counts, but for less than many.  Words above a
threshold are generalised, or removed if they reveal nearly everything, in all documents and
wherever they stand.

Everything is built from SQL functions.  Spans are (start, end) in code points
from 0, end exclusive.  Null texts have no spans.  Rows with the same id are told
apart by their text; equal rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattflow.llm.order_minhash import let
from wattflow.llm.ordering import written
from wattflow.session import read_table

KINDS = ("email", "ip", "card", "phone", "term")

# Runs are possessive and start only where they can't have started before, so that no text takes quadratic time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}]{3,}"
# So many characters, and the rest of the word they end in.
PIECE = r"(?s).{1,%d}[\p{L}\p{N}]*+"

#: Characters of context on either side of an entity.
CONTEXT = 60
#: Occurrences added to each word's own, with the entity beside them as often as in the whole corpus.
PRIOR = 1.0
GENERALISED = 0.85
REMOVED = 0.95
#: Hash values by which words are sorted out before they are joined; a table of them fits in every task.
HASHES = 1 << 20


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _small_parts(text: Column) -> Column:
    """Whether all numbers of a dotted address are at most 255, however many zeros they begin with."""
    return F.forall(F.split(text, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))


def _luhn(text: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice, less nine if that is above nine."""
    digits = F.transform(F.split(F.reverse(_digits(text)), "(?<=.)(?=.)"), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _phone(text: Column) -> Column:
    return F.length(_digits(text)).between(10, 15)


PATTERNS = {"email": (EMAIL, None), "ip": (IP, _small_parts), "card": (CARD, _luhn), "phone": (PHONE, _phone)}


def found(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """All matches from left to right as (start, end, value)."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    first = (F.lit(offset) if isinstance(offset, int) else offset).cast("int")

    def placed(matches: Column, between: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(matches, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(matches, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), F.struct(first.alias("at"), none.alias("spans")),
                           add, lambda done: done["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, let(F.split(text, pattern, -1), lambda between: placed(matches, between))).otherwise(none))


def entities(text: Column) -> Column:
    """Personal data by pattern as (start, order of the kind, end, value), sorted."""
    text = F.coalesce(text, F.lit(""))
    each = []
    for order, (pattern, holds) in enumerate(PATTERNS.values()):
        spans = found(text, pattern)
        if holds:
            spans = F.filter(spans, lambda s: holds(s["value"]))
        each.append(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))))
    return F.array_sort(F.concat(*each))


def _context_words(documents: DataFrame) -> DataFrame:
    """One row for each word near an entity: row, entity, context, word, start, end."""
    near = documents.where(F.size("entities") > 0).select("row", "text", F.explode("entities").alias("seen"))
    start, end = F.col("seen.start"), F.col("seen.end")
    first = F.greatest(start - CONTEXT, F.lit(0))
    before = F.substring("text", first + 1, start - first)
    after = F.substring("text", end + 1, F.lit(CONTEXT))
    # Words that the context cuts in two don't count.
    whole_before = F.when(first > 0, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    whole_after = F.when(F.length(after) == CONTEXT, F.regexp_replace(after, r"\S+\z", "")).otherwise(after)
    return (near.select("row", F.concat_ws(":", "seen.kind", F.lower("seen.value")).alias("entity"),
                        F.xxhash64(before, after).alias("context"),
                        F.explode(F.concat(found(whole_before, WORD, start - F.length(whole_before)), found(whole_after, WORD, end))).alias("beside"))
            .select("row", "entity", "context", F.lower("beside.value").alias("word"), "beside.start", "beside.end"))


def revealing_words(near: DataFrame, documents: DataFrame, threshold: float = GENERALISED) -> DataFrame:
    """entity, word and disclosure of the words that reveal an entity.

    near: rows of words near entities; documents: all texts, for the words' counts.
    """
    pairs = near.groupBy("entity", "word").agg(F.count("*").alias("together"))
    counts = documents.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))).alias("word")).groupBy(
        F.lower("word").alias("word")).agg(F.count("*").alias("times"))
    mentions = near.groupBy("entity").agg(F.count_distinct("row", "context").alias("mentions"))
    total = documents.count()
    # Of all documents, how many bits single out those with the entity, and how many are left once the word is seen?
    share = F.least("mentions", F.lit(total)) / F.lit(float(total + 1))
    bits = -F.log2(share)
    left = -F.log2((F.least("together", "times") + PRIOR * share) / (F.col("times") + PRIOR))
    return (pairs.join(counts, "word").join(mentions, "entity").withColumn("disclosure", 1 - left / bits)
            .where(F.col("disclosure") >= threshold).select("entity", "word", "disclosure"))


def _places(rows: DataFrame, words: DataFrame) -> DataFrame:
    """row, word, start and end wherever one of the words may stand: words with the same short hash come along.

    Texts are cut after whole words, first into long and then into short pieces, so
    that the time to place all words grows with the length of the text only.
    """
    short = lambda word: F.pmod(F.xxhash64(word), F.lit(HASHES)).alias("short")
    cut = rows.select("row", F.explode(found(F.coalesce("text", F.lit("")), PIECE % 65536)).alias("part"))
    cut = cut.select("row", F.explode(found(F.col("part.value"), PIECE % 256, F.col("part.start"))).alias("part"))
    each = cut.select("row", F.col("part.value").alias("piece"), F.col("part.end").alias("piece_end"),
                      F.posexplode(F.regexp_extract_all("part.value", F.lit(WORD), F.lit(0))).alias("number", "found"))
    likely = each.withColumn("short", short(F.lower("found"))).join(F.broadcast(words.select(short("word")).distinct()), "short", "left_semi")
    # Split at the words up to this one, the piece's last part is what follows it.
    end = F.col("piece_end") - F.length(F.element_at(F.split("piece", WORD, F.col("number") + 2), -1))
    return likely.select("row", F.lower("found").alias("word"), (end - F.length("found")).alias("start"), end.alias("end"))


def personal_spans(documents: DataFrame, threshold: float = GENERALISED) -> DataFrame:
    """row (id and text hash), entities, and terms (start, end, disclosure) of every document.

    documents: doc_id and text.
    """
    rows = documents.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).alias("row"), "text")
    marked = rows.withColumn("entities", entities(F.col("text")))
    near = written(_context_words(marked), "entity-contexts")
    revealing = written(revealing_words(near, rows, threshold).groupBy("word").agg(F.max("disclosure").alias("disclosure")), "revealing-words")
    # A word that touches an entity is a word of its own only in the entity's context.
    terms = (near.select("row", "word", "start", "end").union(_places(rows, revealing)).join(revealing, "word")
             .groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms")))
    return _with_terms(marked.select("row", "entities"), terms)


def _with_terms(marked: DataFrame, terms: DataFrame) -> DataFrame:
    same = F.col("m.row").eqNullSafe(F.col("t.row"))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return marked.alias("m").join(terms.alias("t"), same, "left").select(
        "m.*", F.filter(F.coalesce("t.terms", none), lambda term: ~F.exists(
            "m.entities", lambda e: (e["start"] < term["end"]) & (term["start"] < e["end"]))).alias("terms"))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each span (start, end, instead) replaced; of overlapping spans, the first gives the replacement."""
    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(F.when(fresh, F.concat(done["text"], gap, span["instead"])).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, begun, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitised(documents: DataFrame, threshold: float = GENERALISED) -> DataFrame:
    """documents with personal data in text replaced by its kind, and revealing words generalised or removed."""
    # The document stays in one column, so its own columns may have any name.
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    rows = documents.select(F.struct("*").alias("document"), row.alias("row"))
    marked = personal_spans(documents, threshold).where((F.size("entities") > 0) | (F.size("terms") > 0)).dropDuplicates(["row"]).alias("s")
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    spans = F.array_sort(F.concat(
        F.transform("s.entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.get(names, e["kind"]).alias("instead"))),
        F.transform("s.terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(
            t["disclosure"] >= REMOVED, "").otherwise("[term]").alias("instead")))))
    joined = rows.alias("d").join(marked, F.col("d.row").eqNullSafe(F.col("s.row")), "left")
    text = F.when(F.col("s.row").isNull(), F.col("document.text")).otherwise(_replaced(F.col("document.text"), spans)).alias("text")
    return joined.select(*(text if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    marked = personal_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    place = lambda s, kind: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))
    base = F.transform("entities", lambda s: place(s, s["kind"]))
    terms = F.transform("terms", lambda s: place(s, F.lit(len(KINDS) - 1)))
    return marked.select(
        F.col("row.id").alias("doc_id"),
        *(F.size(F.filter("entities", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.array_sort(F.concat(base, terms))).alias("spans"))
