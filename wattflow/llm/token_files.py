"""Token ids in compact binary files, and reading them back.

Documents are encoded once, cut into ranges of ascending ids, and each range
becomes one file: a header with the code lengths, the documents' ids and token
counts, the place of the file's first token in the whole corpus, a bit offset
for every block, and the Huffman-coded ids.  One code serves all files; it comes
from the counts of all ids.

Null texts count as empty and hold only the end id.  Rows without an id come
first; rows with the same id follow each other.  An empty table gives no files.
Ids must be below 65,536.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm.huffman import Code, code_lengths
from wattflow.llm.ordering import order_key, with_ranges, written
from wattflow.llm.words import SPACED, SpanHashes, runs, slices, value_bytes
from wattflow.session import read_table, run_dir, ship_package

MAGIC = b"WFTOK001"
#: bytes of code lengths, documents, tokens, tokens of earlier files, blocks, packed words
HEADER = struct.Struct("<8s6Q")
REMEMBERED = 1_000_000
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SIGNS = SPACED & ~LETTERS


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


class PieceTokenizer:
    """Encodes texts by their distinct pieces, cut where the tokenizer splits anyway.

    Pieces are runs of letters and runs of anything else but white space.  Where
    that is not sure to be a border (apostrophes, marks and signs outside ASCII),
    the whole run between white space is one piece.  Pieces are known by a 64-bit hash.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[int, bytes] = {}
        self.unsure: set[int] = set()

    def _learn(self, pieces: dict[int, str]) -> None:
        merges = self.tokenizer.model.tokenize
        rest = []
        for key, piece in pieces.items():
            if piece.isascii() and piece.isalpha():  # needs no splitting or composing, only its merges
                self.known[key] = id_bytes([x.id for x in merges(piece.lower())])
            else:
                rest.append(key)
                if "'" in piece or not (piece.isascii() or unicodedata.normalize("NFC", piece).lower().isalpha()):
                    self.unsure.add(key)
        found = self.tokenizer.encode_batch_fast([pieces[key] for key in rest], add_special_tokens=False)
        self.known.update((key, id_bytes(x.ids)) for key, x in zip(rest, found))

    def _distinct(self, raw: bytes, start: np.ndarray, end: np.ndarray, hashes: SpanHashes) -> tuple[np.ndarray, list[int]]:
        """Each piece's place among the distinct ones, and the hashes of these, all of them learned."""
        place, distinct = pd.factorize(hashes.of(start, end))
        example = np.empty(len(distinct), np.int64)
        example[place] = np.arange(len(place))
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        at = example[new]
        self._learn({keys[i]: raw[a:b].decode() for i, a, b in zip(new, start[at].tolist(), end[at].tolist())})
        return place, keys

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.unsure.clear()
        data, bounds = value_bytes(column)
        raw, hashes = data.tobytes(), SpanHashes(data)
        spans = [runs(data, bounds, kind) for kind in (LETTERS, SIGNS)]
        start, end = (np.concatenate(x) for x in zip(*spans))
        order = np.argsort(start, kind="stable")
        start, end = start[order], end[order]
        place, keys = self._distinct(raw, start, end, hashes)
        unsure = np.array([key in self.unsure for key in keys], bool)[place]
        if unsure.any():
            first, last = runs(data, bounds, SPACED)
            inside = np.searchsorted(first, start, "right") - 1
            whole = np.unique(inside[unsure])
            apart = ~np.isin(inside, whole)
            start, end = np.concatenate([start[apart], first[whole]]), np.concatenate([end[apart], last[whole]])
            order = np.argsort(start, kind="stable")
            start, end = start[order], end[order]
            place, keys = self._distinct(raw, start, end, hashes)
        ids = [self.known[key] for key in keys]
        flat = np.frombuffer(b"".join(ids), "<u2")
        lengths = np.array([len(x) // 2 for x in ids], np.int64)
        offsets = np.cumsum(lengths) - lengths
        each = lengths[place]
        ends = np.concatenate([[0], np.cumsum(each)])
        # Every token's place in flat: its piece's first id, and how far it is into the piece.
        tokens = flat[np.arange(ends[-1]) + np.repeat(offsets[place] - ends[:-1], each)]
        cuts = ends[np.searchsorted(start, bounds)].tolist()
        return [tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


_tokenizers: dict[str, PieceTokenizer] = {}


def encoded(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, order, n_tokens and ids (two bytes each) with the end id behind every text."""
    end = int(end_id).to_bytes(2, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = PieceTokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                ids = [x + end for x in _tokenizers[tokenizer_path].encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("order"), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "order", "n_tokens", "ids"])

    return documents.select("doc_id", order_key().alias("order"), "text").mapInArrow(
        run, "doc_id bigint, order bigint, n_tokens bigint, ids binary")


def id_counts(rows: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in batches:
            raw, _ = value_bytes(batch.column("ids"))
            total += np.bincount(raw.view("<u2"), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(65536, np.int64)
    for token, n in rows.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def file_bytes(code: Code, doc_ids: list, ids: list[bytes], start: int) -> bytes:
    """One file for documents in order; start: tokens in earlier files."""
    tokens = np.frombuffer(b"".join(ids), "<u2")
    packed, offsets = code.encode(tokens)
    lengths = zlib.compress(code.lengths.astype(np.uint8).tobytes())
    present = np.array([x is not None for x in doc_ids], np.uint8)
    return b"".join([
        HEADER.pack(MAGIC, len(lengths), len(ids), len(tokens), start, len(offsets), len(packed)), lengths,
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), present.tobytes(), np.array([len(x) // 2 for x in ids], "<u8").tobytes(),
        offsets.astype("<u8").tobytes(), packed.astype("<u4").tobytes()])


def read_file(content: bytes, codes: dict[bytes, Code]) -> tuple[list, np.ndarray, int, np.ndarray]:
    """Document ids, their token counts, the place of the first token, and all ids."""
    magic, coded, documents, tokens, start, blocks, words = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    lengths = take("u1", coded).tobytes()
    if lengths not in codes:
        codes[lengths] = Code(np.frombuffer(zlib.decompress(lengths), np.uint8))
    doc_ids = [int(x) if there else None for x, there in zip(take("<i8", documents), take("u1", documents))]
    counts, offsets, packed = take("<u8", documents), take("<u8", blocks), take("<u4", words)
    return doc_ids, counts, start, codes[lengths].decode(packed, offsets, tokens)


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> int:
    """Encode documents into files under folder, in ascending order of doc_id; returns their number of tokens.

    folder: a new folder, as a path or URI, that every executor can write to.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = written(encoded(documents, tokenizer_path, end_id), "token-ids")
    shared = spark.sparkContext.broadcast(code_lengths(id_counts(rows)))
    files = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_ranges(rows, "order", ranges=files)
    # One row per file.
    starts, total = {}, 0
    for number, n in sorted(ranged.groupBy("range").agg(F.sum("n_tokens")).collect()):
        starts[number], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        code, number, doc_ids, ids = Code(shared.value), None, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            if number is not None:
                # A task that runs twice replaces the file with the same bytes.
                draft = f"{root}/_{number:06d}-{uuid.uuid4().hex}"
                with store.open_output_stream(draft) as out:
                    out.write(file_bytes(code, doc_ids, ids, starts[number]))
                store.move(draft, f"{root}/{number:06d}.tokens")
                yield pa.RecordBatch.from_arrays([pa.array([len(ids)], pa.int64())], ["documents"])

        for batch in batches:
            for key, doc_id, tokens in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "ids"))):
                if key != number:
                    yield from finish()
                    number, doc_ids, ids = key, [], []
                doc_ids.append(doc_id)
                ids.append(tokens)
        yield from finish()

    (ranged.select("range", "order", "doc_id", "ids").repartition(files, "range").sortWithinPartitions("range", "order", F.crc32("ids"))
     .mapInArrow(run, "documents bigint").agg(F.sum("documents")).collect())
    return total


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens before the document), n_tokens and ids (four bytes each) from the files."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[bytes, Code] = {}
        for batch in batches:
            for content in batch.column("content"):
                doc_ids, counts, start, ids = read_file(content.as_buffer(), codes)
                ends = np.cumsum(counts).astype(np.int64)
                wide = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ends - counts.astype(np.int64) + start), pa.array(counts.astype(np.int64)),
                     pa.array([wide[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return files.select("content").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to files and describe what reading them gives."""
    folder = run_dir(spark, "token-files")
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    documents = read_table(spark, tables_dir, "documents")
    if not write_token_files(documents, path, 2, folder):
        return spark.createDataFrame([], "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
