"""Order MinHash fingerprints, which reflect edit distance rather than shared words.

A text becomes runs of three words.  Each run is numbered by how often it has
occurred so far, so repeats count.  Numbered runs are hashed and dealt to 128
bins; each bin keeps its two smallest, puts them back into text order and hashes
the pair.  Two texts agree in a bin only if they share both runs in the same
order.  Everything is built from SQL functions.

Words are cut after 16 characters, so text without spaces still gives runs.
Null and blank texts have the empty fingerprint; two of those are alike (1.0),
one beside any other text is not (0.0).  White space only separates
words: its kind and amount do not count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wattflow.llm.ordering import order_key, with_ranges
from wattflow.session import read_table

BIN_BITS = 7
#: A packed number holds 40 bits of a hash above 24 bits of a position in the text.
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once per row and use it any number of times in body."""
    return F.transform(F.array(value), body)[0]


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("bigint").bitwiseAND(F.lit(POSITION)))


def _key(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BIN_BITS)


def _starts(items: Column, same: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    """Whether an item of a sorted array is the first of its group."""
    return lambda x, i: (i == 0) | (same(F.get(items, i - 1)) != same(x))


def _numbered_repeats(again: Column) -> Column:
    """Second and later occurrences, sorted by run: hash each with its number."""
    def runs(firsts: Column) -> Column:
        return F.flatten(F.transform(firsts, lambda first, i: F.transform(
            F.slice(again, first + 1, F.coalesce(F.get(firsts, i + 1), F.size(again)) - first),
            lambda x, number: _packed(F.xxhash64(_key(x), number), x))))
    first = _starts(again, _key)
    return let(F.filter(F.transform(again, lambda x, i: F.when(first(x, i), i).otherwise(-1)), lambda i: i >= 0), runs)


def _numbered(runs: Column) -> Column:
    """Sorted runs to distinct hashes of (run, occurrence number), sorted."""
    first = _starts(runs, _key)
    return F.sort_array(F.concat(
        F.filter(runs, first),
        let(F.filter(runs, lambda x, i: ~first(x, i)), _numbered_repeats)))


def _pairs(smallest: Column) -> Column:
    """At most two numbers for each bin to one: the bin above 16 bits of the ordered pair's hash."""
    def pair(x: Column, i: Column) -> Column:
        after = F.get(smallest, i + 1)
        other = F.when(_bin(after) == _bin(x), after)
        earlier = F.coalesce(other.bitwiseAND(F.lit(POSITION)) < x.bitwiseAND(F.lit(POSITION)), F.lit(False))
        hashed = F.when(earlier, F.xxhash64(_key(other), _key(x))).otherwise(F.xxhash64(_key(x), _key(other)))
        first = (i == 0) | (_bin(F.get(smallest, i - 1)) != _bin(x))
        return F.when(first, (_bin(x) * 65536 + F.shiftrightunsigned(hashed, 48)).cast("int")).otherwise(-1)
    return F.filter(F.transform(smallest, pair), lambda x: x >= 0)


def order_minhash(text: Column) -> Column:
    """The text's signature: one int for each bin that holds anything."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))
    runs = let(words, lambda w: F.sort_array(F.transform(
        w, lambda x, i: _packed(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), i))))
    smallest = let(let(runs, _numbered), lambda n: F.filter(n, lambda x, i: (i < 2) | (_bin(F.get(n, i - 2)) != _bin(x))))
    return let(smallest, _pairs)


def as_text(signature: Column) -> Column:
    """Six hexadecimal digits for each bin in use."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs that two texts have in common, in order: 0 to 1.

    A bin agrees if both of its runs are shared, so the square root of the
    agreeing share estimates the overlap of the two sets of runs.
    """
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    overlap = F.sqrt(F.size(F.array_intersect(a, b)) / F.greatest(bins, F.lit(1)))
    return F.when(bins == 0, 1.0).otherwise(2 * overlap / (1 + overlap))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: that column's value in the row with the next doc_id; the last row's next is the first.

    Rows move once, by id range.  The first row of each range is also sent to
    the range before it, as the next of that range's last row.
    """
    ranged = with_ranges(documents.withColumn("order", order_key()), "order")
    # One row per range, and their number is fixed by the number of partitions.
    firsts = sorted(ranged.groupBy("range").agg(F.min("order")).collect())
    before = documents.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "order bigint, guest_of int")
    moved = (ranged.join(F.broadcast(before), "order", "left")
             .withColumn("to", F.explode(F.array_compact(F.array(
                 F.struct("range", F.lit(0).alias("guest")),
                 F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("range"), F.lit(1).alias("guest")))))))
             .select("*", F.col("to.range").alias("goes_to"), "to.guest").drop("to", "range", "guest_of"))
    ordered = Window.partitionBy("goes_to").orderBy("guest", "order", F.xxhash64("text"))
    return (moved.select("*", *(F.lead(c).over(ordered).alias(f"next_{c}") for c in columns))
            .where("guest = 0").drop("goes_to", "guest", "order"))


def edited(text: Column, following: Column) -> Column:
    """The text with its last half replaced by as many characters from the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def edit_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of a half-replaced copy and of the next document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(documents.withColumn("signature", order_minhash(F.col("text"))), ["text", "signature"])
    changed = (marked.withColumn("edited", edited(F.col("text"), F.col("next_text")))
               .withColumn("n_chars", F.length("text").cast("bigint"))
               .select("doc_id", "n_chars", "signature", "next_signature", F.sha2("edited", 256).alias("edited_sha256"),
                       order_minhash(F.col("edited")).alias("edited_signature")))
    return changed.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
