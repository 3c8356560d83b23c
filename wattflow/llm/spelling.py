"""Groups spelling variants: links each word to the much commoner word one edit away.

Words that differ by one inserted, deleted or replaced letter are found with an index
of grams of variable length.  A dictionary of the most frequent grams is built over
all words; from every place of a word the gram runs on while it is frequent, so
common beginnings get longer grams.  An edit can only affect the grams that touch
its place.  All others stay, so two words that are one edit apart share every
unaffected gram.  Their lists are merged by grouping on all of them at once, and
what meets there is verified.

The dictionary holds at most GRAM_SHARE grams of each length, whatever the corpus.

Null texts have no words.  A corpus without repeated words gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattflow.llm.ordering import written
from wattflow.session import read_table, ship_package

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: How much commoner a word must be to count as the form of another.
COMMONER = 10
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram is frequent if it makes up more than one in GRAM_SHARE of all grams of its length.
GRAM_SHARE = 4096
#: Ends of words; no letters.
START, END = "^", "$"


def lower_case(text: Column) -> Column:
    """A-Z in lower case; all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(documents: DataFrame) -> DataFrame:
    """doc_id and word for each run of LEAST_LETTERS letters or more, in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("run")).select("doc_id", lower_case(F.col("run")).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """word and n, the times it occurs, for words that are long and frequent enough."""
    counted = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_OCCURRENCES)


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams that are too common to tell words apart, so that longer ones take their place."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    grams = None
    for length in range(SHORTEST_GRAM, LONGEST_GRAM):
        every = F.transform(F.sequence(F.lit(1), F.char_length("word") + (3 - length)), lambda i: F.substring(marked, i, F.lit(length)))
        grams = (grams.unionAll if grams else lambda one: one)(words.select(F.lit(length).alias("length"), F.explode(every).alias("gram")))
    counts = grams.groupBy("length", "gram").agg(F.count("*").alias("times"))
    totals = counts.groupBy("length").agg((F.sum("times") / GRAM_SHARE).alias("most"))
    return {row[0] for row in counts.join(F.broadcast(totals), "length").where("times > most").select("gram").collect()}


def unaffected_before(marked: str, frequent: set[str]) -> list[int]:
    """For an edit at each place: how far the grams that end before it reach."""
    reach = [0] * (len(marked) + 1)
    for begin in range(len(marked) - 1):
        end = begin + SHORTEST_GRAM
        while end - begin < LONGEST_GRAM and end < len(marked) and marked[begin:end] in frequent:
            end += 1
        reach[end] = end
    for place in range(1, len(reach)):
        reach[place] = max(reach[place], reach[place - 1])
    return reach


def shared_grams(word: str, frequent: set[str]) -> set[str]:
    """What stays of a word after an edit at each of its places: the unaffected grams, joined.

    The grams behind an edit reach right up to it, those before it may end
    earlier; the number of letters between them is kept in their place.
    """
    marked = START + word + END
    reach = unaffected_before(marked, frequent)
    left = [f"{marked[:reach[place]]}{place - reach[place]}" for place in range(len(marked))]
    replaced = {left[place] + marked[place + 1:] for place in range(1, len(marked) - 1)}
    return replaced | {left[place] + marked[place:] for place in range(1, len(marked))}


def neighbours(words: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of words (word, n) that are one edit apart, in both directions.

    The lists are some twenty times as large as the words they are estimated by, so
    a merge join is asked for: they must not be broadcast through the driver.
    """
    ship_package(words.sparkSession)
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                grams = [list(shared_grams(word, frequent)) for word in part.column(0).to_pylist()]
                lists = pa.array(grams, pa.list_(pa.string()))
                rows = lists.value_parent_indices() if hasattr(lists, "value_parent_indices") else pa.compute.list_parent_indices(lists)
                yield pa.RecordBatch.from_arrays([lists.flatten(), part.column(0).take(rows), part.column(1).take(rows)], ["grams", "word", "n"])

    listed = words.select("word", "n").mapInArrow(index, "grams string, word string, n bigint").select(F.xxhash64("grams").alias("grams"), "word", "n")
    other = listed.select("grams", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge")
    return listed.join(other, "grams").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select(
        "word", "near", "near_n").distinct()


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """word and root: where the links word -> form end.  most: the largest n of any word.

    Each link leads to a word COMMONER times as frequent, so most bounds their number.
    """
    links = max(1, int(math.log(max(most, COMMONER), COMMONER)))
    roots = written(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(links + 1))):
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        roots = written(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return roots


def variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word (word, n).

    form: the most frequent word one edit away (ties: the first in order), if it is
    COMMONER times as frequent, else null; root: the end of the chain of forms.
    """
    words = written(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.less") >= COMMONER * F.col("n")
    linked = written(words.join(near.hint("merge"), "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "variants")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = last_forms(linked.where("form IS NOT NULL"), most)
    return linked.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the words of all documents."""
    return variants(vocabulary(runs(read_table(spark, tables_dir, "documents"))))
