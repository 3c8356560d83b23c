"""Byte-level BPE encoding and decoding as relational queries.

Each Spark task holds an in-process DuckDB table of the vocabulary's merges.  A
recursive query starts with the bytes of each new word and contracts, in every
step, the leftmost pair of lowest rank of each word, until no pair can merge.
Only the two pairs beside a contracted one are new, so only these are looked up.
Words are remembered, so each is merged once per task.  Decoding selects the
bytes of token ids from the vocabulary and concatenates them in order.

Null texts count as empty and give no tokens.  Bytes of a token may end inside a
character, so decoding returns bytes.  Texts of any length are cut into words
first; one word must fit in memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from wattflow.llm.words import slices
from wattflow.session import read_table, ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text that touch more white space, or are empty between two spaces.
EDGE_SPACE = regex.compile(r"^\s|\s$|^$")
#: Words, and pieces, that a task remembers before it starts afresh.  Together with SLICE this
#: bounds its memory to about 500 MB beside its longest text; it never changes results.
REMEMBERED = 500_000
#: Bytes of text that are encoded and decoded at a time; a longer text makes a slice of its own.
SLICE = 1 << 20

#: Tokens of one text that are decoded at a time.
DECODED = 1 << 18
#: Stands for the rank of two tokens that never merge.
NEVER = 2**31 - 1

#: ranks holds, for each token, the rank of the pair that it starts.
MERGE_WORDS_SQL = f"""
WITH RECURSIVE steps(word, tokens, ranks, best) AS (
    SELECT word, tokens, ranks, list_min(ranks) FROM words
    UNION ALL
    SELECT word, tokens, ranks, list_min(ranks)
    FROM (
        SELECT word, CASE WHEN pos > 1 THEN tokens[:pos - 1] ELSE [] END || [best] || tokens[pos + 2:] AS tokens,
               CASE WHEN pos > 2 THEN ranks[:pos - 2] ELSE [] END
               || CASE WHEN pos > 1 THEN [coalesce(a.merged, {NEVER}), coalesce(b.merged, {NEVER})] ELSE [coalesce(b.merged, {NEVER})] END
               || ranks[pos + 2:] AS ranks
        FROM (SELECT *, list_position(ranks, best) AS pos FROM steps WHERE best < {NEVER})
        LEFT JOIN merges a ON a.pair = tokens[pos - 1]::BIGINT * 4294967296 + best
        LEFT JOIN merges b ON b.pair = best::BIGINT * 4294967296 + tokens[pos + 2])
)
SELECT word, tokens FROM steps WHERE best = {NEVER}
"""

DECODE_SQL = """
SELECT part, array_to_string(list_select(characters, places), '') FROM parts, vocabulary
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


class RelationalBpe:
    """Encodes and decodes with an in-process DuckDB database."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        import duckdb

        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.spaced: set[str] = set()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = np.array([ranks.get(bytes([a, b]), NEVER) for a in range(256) for b in range(256)], np.int32).reshape(256, 256)
        merges = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        pair, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._fill("merges", pair=pair, merged=merged.astype(np.int32))
        # One character for each byte, so that parts of characters stay valid text.
        characters = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            characters[rank] = token.decode("latin-1")
        self._fill("vocabulary", characters=[characters])

    def close(self) -> None:
        self.database.close()
        self.words.clear()
        self.pieces.clear()
        self.spaced.clear()

    def _fill(self, name: str, **columns) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _merge(self, words: set[str]) -> None:
        """Remember the token ids of words."""
        merged, rest = self.words, []
        for word in words - merged.keys():
            rank = self.ranks.get(raw := word.encode())
            if rank is None:
                rest.append((word, raw))
            else:
                merged[word] = rank.to_bytes(4, "little")
        if not rest:
            return
        ends = np.cumsum([len(raw) for _, raw in rest])
        data = np.frombuffer(b"".join(raw for _, raw in rest), np.uint8)
        ranks = np.append(self.pairs[data[:-1], data[1:]], np.int32(NEVER))
        ranks[ends - 1] = NEVER
        out = self._ask(MERGE_WORDS_SQL, "words", word=np.arange(len(rest), dtype=np.int32),
                        tokens=_lists(self.single[data], ends), ranks=_lists(ranks, ends))
        tokens = out["tokens"].combine_chunks()
        ids = tokens.flatten().to_numpy().astype("<u4").tobytes()
        ends = (np.cumsum(pc.list_value_length(tokens).to_numpy()) * 4).tolist()
        begin = 0
        for i, end in zip(out["word"].to_pylist(), ends):
            merged[rest[i][0]] = ids[begin:end]
            begin = end

    def _ask(self, query: str, name: str, **columns) -> pa.Table:
        """The result of a query that reads these columns as the table of that name."""
        self.database.register(name, pa.table(columns))
        out = self.database.sql(query).to_arrow_table()
        self.database.unregister(name)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers.

        A single space between two other characters always starts a word, so
        what follows it up to the next such space is split only once.  Texts
        with other runs of white space are split whole.
        """
        for remembered in (self.words, self.pieces, self.spaced):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        cut = [text.split(" ") for text in texts]
        split = self._split(set().union(*(pieces[1:] for pieces in cut)) - self.pieces.keys() - self.spaced)
        heads = []
        for text, pieces in zip(texts, cut):
            first, *rest = pieces
            if rest and (EDGE_SPACE.search(first) or not self.spaced.isdisjoint(rest)):
                first = text
                del pieces[1:]
            heads.append(self.pattern.findall(first))
        self._merge(set().union(*heads, *split.values()))
        self.pieces.update((piece, self._ids(words)) for piece, words in split.items())
        return [self._ids(head) + b"".join(map(self.pieces.__getitem__, pieces[1:])) for head, pieces in zip(heads, cut)]

    def _split(self, pieces: set[str]) -> dict[str, list[str]]:
        """The words of each piece that follows a single space; pieces that touch more white space are noted as spaced."""
        plain = [piece for piece in pieces if piece.split() == [piece]]
        # Without white space of their own, pieces are split together: each begins with the word that holds its space.
        words = self.pattern.findall("".join([f" {piece}" for piece in plain]))
        begins = [i for i, word in enumerate(words) if word[0] == " "]
        split = {piece: words[begin:end] for piece, begin, end in zip(plain, begins, [*begins[1:], len(words)])}
        for piece in pieces - split.keys():
            if EDGE_SPACE.search(piece):
                self.spaced.add(piece)
            else:
                split[piece] = self.pattern.findall(" " + piece)
        return split

    def _ids(self, words: list[str]) -> bytes:
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        ends = np.cumsum([len(ids) // 4 for ids in encoded], dtype=np.int64)
        tokens = np.frombuffer(b"".join(encoded), "<i4")
        if not len(tokens):
            return [b""] * len(encoded)
        cuts = np.union1d(ends[ends > 0], np.arange(DECODED, len(tokens), DECODED))
        out = self._ask(DECODE_SQL, "parts", part=np.arange(len(cuts)), places=_lists(tokens + 1, cuts))
        parts = [b""] * len(cuts)
        for part, characters in zip(*(column.to_pylist() for column in out.columns)):
            parts[part] = characters.encode("latin-1")
        last = np.searchsorted(cuts, ends, "right").tolist()
        return [b"".join(parts[begin:end]) for begin, end in zip([0, *last], last)]


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of documents, then ids (binary, 4 bytes a token) and decoded (binary).

    Columns of the input named ids or decoded are replaced.
    """
    ship_package(documents.sparkSession)
    kept = documents.drop("ids", "decoded")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Closed with the task, so that a reused worker keeps none of its memory.
        with closing(RelationalBpe(read_ranks(ranks_path))) as bpe:
            for batch in batches:
                for part in slices(batch, most_bytes=SLICE):
                    ids = bpe.encode([text or "" for text in part.column("text").to_pylist()])
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(ids, pa.binary()), pa.array(bpe.decode(ids), pa.binary())], [*names, "ids", "decoded"])

    schema = StructType([*kept.schema, StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return kept.mapInArrow(run, schema)


def digest_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, and hashes of the ids and of the decoded bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, decoded = batch.column("ids").to_pylist(), batch.column("decoded").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(x).hexdigest() for x in decoded])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_documents(documents.select("doc_id", "text"), ranks_path).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_multi_50k.tiktoken")
