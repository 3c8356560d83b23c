"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes a set of hashed five-word shingles and a SetSketch of it.
   Documents with equal sets form one class and go on as one.
2. Bands of register values put similar classes into common buckets.  Classes
   joined by buckets form neighbourhoods; no two similar classes lie in
   different ones (a pair at the threshold is missed once in some millions).
3. Each neighbourhood is compared in one task, or in pairs of blocks if it is
   large: the likelihood of the registers picks pairs to verify on the full sets,
   and pairs already connected are passed over.  Only links that connect
   something new come out, so there are fewer links than classes.
4. Connected components of the links give each document its group.

A-Z count as a-z; words end at white space.  A text of fewer than five words is
one shingle.  Null, empty and blank texts have no shingles and stand alone, as do
rows without an id.  Rows with the same id are linked like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm.components import components
from wattflow.llm.ordering import order_key, written
from wattflow.llm.setsketch import REGISTERS, may_reach, sketch_sets
from wattflow.llm.words import Words, mix, slices, words_of
from wattflow.session import read_table, ship_package

SHINGLE_WORDS = 5
BAND_REGISTERS = 5
#: How far the estimate from registers may lie below the similarity of a pair that is still verified.
MARGIN = 0.15
#: Bytes of shingle sets compared with each other at once.
BLOCK_BYTES = 24 << 20


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    n = max(len(words.hash) - SHINGLE_WORDS + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = (hashes ^ words.hash[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix(hashes)
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[begin: end - SHINGLE_WORDS + 1]))
        else:
            short = words.hash[begin:end].tobytes()
            sets.append(np.frombuffer(hashlib.blake2b(short, digest_size=8).digest(), np.uint64) if short else hashes[:0])
    return sets


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketched(documents: DataFrame) -> DataFrame:
    """doc_id, order, text_hash, n_shingles, digest of the set (null if empty) and its registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(words_of(part.column("text")))
                sizes = [len(s) for s in sets]
                registers = sketch_sets(np.concatenate(sets), np.cumsum([0, *sizes]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("order"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array([_digest(s) for s in sets], pa.binary()),
                     pa.array([row.tobytes() if n else None for row, n in zip(registers, sizes)], pa.binary())],
                    ["doc_id", "order", "text_hash", "n_shingles", "digest", "registers"])

    return documents.select("doc_id", order_key().alias("order"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id bigint, order bigint, text_hash bigint, n_shingles bigint, digest binary, registers binary")


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """digest and neighbourhood of the classes that share a band of registers with another."""
    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
                        lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))
    rows = classes.select("digest", F.explode(bands).alias("band"))
    shared = rows.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = rows.join(shared, "band").where("digest <> first").select("digest", "first")
    return components(links).select(F.col("node").alias("digest"), F.col("component").alias("area"))


class _Forest:
    """Components of numbered items."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def connect(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Verified links that connect all similar sets among these, with none to spare."""
    sizes = np.array([len(s) for s in sets])
    elements, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    begins = (np.cumsum(sizes) - sizes).tolist()
    common = times[column] > 1
    own_only = sizes - np.bincount(owner[common], minlength=len(sets))
    # Sets with little of their own come first: they connect most of the others.
    order = np.argsort(own_only / sizes, kind="stable")
    forest, links = _Forest(len(sets)), []
    for k, i in enumerate(order[:-1].tolist()):
        rest = order[k + 1:]
        rest = rest[forest.label[rest] != forest.label[i]]
        # Elements that no other set has can't be shared.
        rest = rest[100 * np.minimum(sizes[i] - own_only[i], sizes[rest] - own_only[rest])
                    >= percent * np.maximum(sizes[i] + own_only[rest], sizes[rest] + own_only[i])]
        if len(rest):
            rest = rest[may_reach(percent / 100 - MARGIN, registers[i], sizes[i], registers[rest], sizes[rest])]
        if not len(rest):
            continue
        inside = np.zeros(len(elements), bool)
        inside[column[begins[i]: begins[i] + sizes[i]]] = True
        for j in rest.tolist():
            if forest.label[j] == forest.label[i]:
                continue
            shared = int(np.count_nonzero(inside[column[begins[j]: begins[j] + sizes[j]]]))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, j))
                forest.join(i, j)
    return links


def similar_classes(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between digests that connect all similar classes.

    members: digest, order (of one document with that set), area, n_shingles, registers.
    """
    spark = documents.sparkSession
    areas = members.groupBy("area").agg(F.sum(8 * F.col("n_shingles") + 2 * REGISTERS).alias("bytes")).withColumn(
        "blocks", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int"))
    total = areas.agg(F.sum(F.col("bytes") * F.col("blocks"))).first()[0] or 0
    bundles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * total // BLOCK_BYTES)
    own = F.pmod(F.xxhash64("digest"), "blocks").cast("int")
    # Every block meets every other and itself once.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = (members.join(areas.drop("bytes"), "area").withColumn("pair", F.explode(meets))
             .select("digest", "registers", "order", F.xxhash64("area", "pair").alias("place")))
    texts = documents.select(order_key().alias("order"), "text").join(dealt, "order")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(words_of(part.column("text")))
                # Another row may have the same id and a different text.
                kept = pa.array([_digest(s) == digest for s, digest in zip(sets, part.column("digest").to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("digest"), part.column("registers"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["place", "digest", "registers", "shingles"]).filter(kept)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        place = table.column("place").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        links = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            part = {row["digest"]: row for row in table.slice(begin, end - begin).to_pylist()}
            rows = list(part.values())
            if len(rows) > 1:
                found = connect([np.frombuffer(row["shingles"], np.uint64) for row in rows],
                                np.stack([np.frombuffer(row["registers"], np.uint16) for row in rows]), percent)
                links += [(rows[i]["digest"], rows[j]["digest"]) for i, j in found]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return (texts.mapInArrow(to_sets, "place bigint, digest binary, registers binary, shingles binary")
            .groupBy(F.pmod("place", F.lit(bundles)).alias("bundle")).applyInArrow(
                lambda table: compare(table.select(["place", "digest", "registers", "shingles"])), "a binary, b binary"))


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id: the smallest id reachable over links of at least that similarity."""
    ship_package(documents.sparkSession)
    rows = written(sketched(documents), "shingle-sketches")
    classes = written(rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("order").alias("order"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "shingle-classes")
    members = written(classes.join(neighbourhoods(classes), "digest"), "shingle-areas")
    groups = components(similar_classes(documents, members, percent)).select(F.col("node").alias("digest"), "component")
    grouped = classes.select("digest", "order").join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    firsts = grouped.groupBy("component").agg(F.min("order").alias("component_id"))
    named = grouped.join(firsts, "component").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id, and of equal rows one; all columns kept."""
    key = ["row_order", "row_hash"]
    groups = written(near_duplicate_groups(documents, percent).select(
        order_key().alias(key[0]), F.col("text_hash").alias(key[1]), (F.col("doc_id") != F.col("component_id")).alias("goes")), "near-duplicates")
    repeated = F.col("rows") > 1
    marks = groups.groupBy(key).agg(F.max(F.coalesce("goes", F.lit(False))).alias("goes"), F.count("*").alias("rows")).where(F.col("goes") | repeated)
    keyed = documents.select(F.struct("*").alias("document"), order_key().alias(key[0]), F.xxhash64("text").alias(key[1]))
    kept = keyed.join(marks, key, "left").where("goes is null or not goes")
    if marks.where(repeated & ~F.col("goes")).isEmpty():
        return kept.select("document.*")
    once = kept.where(repeated).dropDuplicates(key)
    return kept.where("rows is null").union(once).select("document.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.drop("text_hash").withColumn("kept", F.col("doc_id") == F.col("component_id"))
