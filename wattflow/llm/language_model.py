"""N-gram language model in an Elias-Fano trie.

The first level holds the hashes of all training words.  An entry of a further
level is an n-gram: its context (the n-gram before it, by its place in the level
before) and its last word (by its place in the first level).  A level keeps its
contexts in order, for each a pointer to its first successor, and all successors
one context after the other; contexts, pointers and successors are rising
sequences in Elias-Fano form.  A search finds the context, then looks for the
word among that context's successors only.

Each n-gram has its discounted share of its context, and each context what the
discounts leave to the next shorter one, as 16-bit logarithms.  Word counts are
exact.  N-grams that occur once are kept: most of what a text shares with the
training texts beyond single words was seen only once.

A level is cut into parts by context; a frequent context's successors are spread
over all parts.  Tasks count each part in one shuffle of packed keys and write it
as one file in the shared folder, which scoring tasks map into memory.  That
folder must be a mounted file system.

A-Z count as a-z.  Each text ends with an end token.  Null and empty texts
consist of that token alone.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm.elias_fano import Sequence, build
from wattflow.llm.ordering import written
from wattflow.llm.words import slices, words_of
from wattflow.session import read_table, run_dir, ship_package

ORDER = 3
DISCOUNT = 0.75
#: Tokens that are counted into one file, on average.
FILE_TOKENS = 4_000_000
#: Contexts that occur more often have their successors in all files.
FREQUENT = 1_000_000
#: Steps of a 16-bit logarithm to a factor of ten.
LOG_STEPS = 3000
END = np.int64(1)
#: Tokens that a task counts or looks up at once.
GATHERED = 1_000_000
#: N-grams searched at once, so that what a search computes stays in the processor's cache.
SEARCHED = 16_384
SEQUENCES = ("contexts", "pointers", "successors")


def _mounted(folder: str) -> str:
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"the model's files can't be mapped into memory from {folder}; use a mounted folder")
    return where.path


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end behind every text, and the number of tokens of each text."""
    words = words_of(column)
    tokens = np.insert((words.hash >> np.uint64(1)).astype(np.int64), words.first[1:], END)
    return tokens, words.counts + 1


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows without their texts, the texts' tokens, and the offsets of the texts, some whole texts at a time."""
    def joined() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows, tokens, counts = zip(*held)
        return pa.concat_batches(rows), np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    held, size = [], 0
    for batch in batches:
        for part in slices(batch):
            held.append((part.drop_columns(["text"]), *_tokens(part.column("text"))))
            size += len(held[-1][1])
            if size >= GATHERED:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def by_part(part: np.ndarray, most: int = 2**62) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number that occurs, and where: at most so many places at once."""
    if len(part):
        order = np.argsort(part.astype(np.min_scalar_type(int(part.max()))), kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
        for begin, end in zip(cuts, [*cuts[1:], len(order)]):
            for at in range(begin, end, most):
                yield int(part[order[begin]]), order[at: min(end, at + most)]


def packed(keys: np.ndarray, n: np.ndarray) -> bytes:
    """Ascending keys and their counts: steps between keys, then counts, byte by byte in as many bytes as they need."""
    columns = np.diff(keys, prepend=0), n
    widths = [max(1, -(-int(x.max()).bit_length() // 8)) for x in columns]
    return bytes(widths) + b"".join(
        x.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes() for x, width in zip(columns, widths))


def unpacked(entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    first, second = entries[0], entries[1]
    planes = np.frombuffer(entries, np.uint8, offset=2).reshape(first + second, -1)
    wide = np.zeros((2, planes.shape[1], 8), np.uint8)
    wide[0, :, :first], wide[1, :, :second] = planes[:first].T, planes[first:].T
    steps, n = wide.view("<i8")[:, :, 0]
    return np.cumsum(steps), n


def save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays of 1 to 8 byte numbers behind each other, each from a multiple of eight bytes on."""
    about, at = {}, 0
    for name, x in arrays.items():
        about[name] = (x.dtype.str, at, len(x))
        at += -(-x.nbytes // 8) * 8
    head = json.dumps(about).encode()
    head += b" " * (-len(head) % 8)
    with open(path, "wb") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for x in arrays.values():
            out.write(x.tobytes() + bytes(-x.nbytes % 8))


def load(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    raw = np.asarray(np.memmap(path, np.uint8, "r"))
    head = int.from_bytes(raw[:8].tobytes(), "little")
    return {name: np.frombuffer(raw, kind, n, 8 + head + at) for name, (kind, at, n) in json.loads(raw[8: 8 + head].tobytes()).items()}


def _log(share: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(share) * LOG_STEPS), 0, 65535).astype(np.uint16)


def _share(logs: np.ndarray) -> np.ndarray:
    return 10.0 ** (logs.astype(np.float64) / -LOG_STEPS)


class Level:
    """The files of one level: for each part its path and the number of entries before it."""

    def __init__(self, parts: int, often: int):
        self.parts, self.often, self.total, self.entries = parts, often, 0, 0
        self.files: dict[int, tuple[str, int]] = {}
        #: Places and counts of frequent entries: those that occur more than `often` times.
        self.frequent, self.frequent_n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.opened: dict[int, dict] = {}  # by the task that searches

    def open(self, part: int) -> dict:
        if part not in self.opened:
            arrays = load(self.files[part][0])
            named = lambda name: {key.partition(".")[2]: x for key, x in arrays.items() if key.startswith(f"{name}.")}
            self.opened[part] = arrays | {name: Sequence(named(name)) for name in SEQUENCES if f"{name}.about" in arrays}
        return self.opened[part]


class Words(Level):
    """The first level: hashes of words with their counts."""

    def keys(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and key in the part of each token."""
        return ((tokens >> 31) * self.parts) >> 32, tokens

    def arrays(self, part: int, keys: np.ndarray, n: np.ndarray) -> tuple[dict[str, np.ndarray], list]:
        return {**{f"successors.{name}": x for name, x in build(keys).items()}, "n": n}, []

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place, or -1, and its count."""
        tokens, back = np.unique(tokens, return_inverse=True)
        place, n = np.full(len(tokens), -1, np.int64), np.zeros(len(tokens), np.int64)
        for part, asked in by_part(self.keys(tokens)[0], SEARCHED):
            if part in self.files:
                at = self.open(part)["successors"].find(tokens[asked])
                hit = at >= 0
                place[asked[hit]] = self.files[part][1] + at[hit]
                n[asked[hit]] = self.open(part)["n"][at[hit]]
        return place[back], n[back]


class Grams(Level):
    """A further level: n-grams below the contexts of the level before."""

    def __init__(self, parts: int, contexts: Level, vocabulary: int):
        super().__init__(parts, contexts.often)
        self.vocabulary = vocabulary
        self.spread, self.spread_n = contexts.frequent, contexts.frequent_n
        self.spread_rest = np.ones(len(self.spread))

    def _rank(self, context: np.ndarray) -> np.ndarray:
        """Number among the frequent contexts, or -1."""
        if not len(self.spread):
            return np.full(len(context), -1, np.int64)
        rank = np.minimum(np.searchsorted(self.spread, context), len(self.spread) - 1)
        return np.where(self.spread[rank] == context, rank, -1)

    def _split(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, number of the context in the part, and rank; frequent contexts have the first numbers in every part."""
        rank = self._rank(context)
        if not len(self.spread):
            return context % self.parts, context // self.parts, rank
        part = np.where(rank >= 0, context + word, context) % self.parts
        return part, np.where(rank >= 0, rank, len(self.spread) + context // self.parts), rank

    def keys(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and key in the part of each n-gram."""
        part, local, _ = self._split(context, word)
        return part, local * self.vocabulary + word

    def arrays(self, part: int, keys: np.ndarray, n: np.ndarray) -> tuple[dict[str, np.ndarray], list]:
        """What a part's file holds, and (rank, successors here) of frequent contexts."""
        context, word = np.divmod(keys, self.vocabulary)
        begin = np.flatnonzero(np.diff(context, prepend=-1))
        size = np.diff(begin, append=len(keys))
        context, total = context[begin], np.add.reduceat(n, begin)
        common = np.searchsorted(context, len(self.spread))
        # Wherever a frequent context's n-gram ends a word, another word follows, so its own count is the total.
        total[:common] = self.spread_n[context[:common]]
        # Each context's successors go on from the last one of the context before, so all of them rise.
        reach = word[begin + size - 1] + 1
        successors = np.repeat(np.cumsum(reach) - reach, size) + word + 1
        sequences = {"contexts": context, "pointers": np.append(begin, len(keys)), "successors": successors}
        return ({f"{name}.{key}": x for name, values in sequences.items() for key, x in build(values).items()}
                | {"share": _log((n - DISCOUNT) / np.repeat(total, size)), "rest": _log(DISCOUNT * size / total)},
                list(zip(context[:common].tolist(), size[:common].tolist())))

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each n-gram's place or -1, its discounted share of the context, and what the context leaves to a shorter one.

        A context or word of -1 is unknown. Unknown contexts leave everything.
        """
        found = np.full(len(context), -1, np.int64), np.zeros(len(context)), np.ones(len(context))
        asked = np.flatnonzero(context >= 0)
        part, local, rank = self._split(context[asked], word[asked])
        for number, here in by_part(part):
            if number not in self.files:
                continue
            keys = local[here] * (self.vocabulary + 1) + word[asked[here]] + 1
            order = np.argsort(keys)  # equal n-grams are searched once, neighbours in the level together
            keys, here = keys[order], asked[here[order]]
            for cut in range(0, len(keys), SEARCHED):
                some = keys[cut: cut + SEARCHED]
                new = np.diff(some, prepend=-1) != 0
                back = np.cumsum(new) - 1
                for out, values in zip(found, self._search(number, *np.divmod(some[new], self.vocabulary + 1))):
                    out[here[cut: cut + SEARCHED]] = values[back]
        if len(self.spread):
            found[2][asked] = np.where(rank >= 0, self.spread_rest[rank], found[2][asked])
        return found

    def _search(self, part: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What find returns, for ascending n-grams of one part: contexts by their numbers there, words from 1, 0 if unknown."""
        place, share, rest = np.full(len(context), -1, np.int64), np.zeros(len(context)), np.ones(len(context))
        file, before = self.open(part), self.files[part][1]
        new = np.diff(context, prepend=-1) != 0
        i = file["contexts"].find(context[new])
        held = i >= 0
        # For each n-gram the number of its context among those that the part holds, or -1.
        of = np.where(held, np.cumsum(held) - 1, -1)[np.cumsum(new) - 1]
        i, gram = i[held], np.flatnonzero(of >= 0)
        rest[gram] = _share(file["rest"][i])[of[gram]]
        begin, end = file["pointers"].at(i), file["pointers"].at(i + 1)
        base = np.where(begin > 0, file["successors"].at(np.maximum(begin - 1, 0)), 0)
        gram = gram[word[gram] > 0]
        of = of[gram]
        at = file["successors"].find(base[of] + word[gram])
        hit = (at >= begin[of]) & (at < end[of])
        place[gram[hit]] = before + at[hit]
        share[gram[hit]] = _share(file["share"][at[hit]])
        return place, share, rest


class Model:
    """What tasks need to search the trie."""

    def __init__(self, words: Words):
        self.words = words
        self.levels: list[Grams] = []  # from two words on

    @staticmethod
    def contexts(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The n-gram that ends before each token; a text's first token has none."""
        context = np.full(len(gram), -1, np.int64)
        context[1:] = gram[:-1]
        context[bounds[:-1]] = -1
        return context

    def search(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Words' places and counts, places of the longest n-grams, and each level's shares and rests."""
        word, n = self.words.find(tokens)
        gram, found = word, []
        for level in self.levels:
            gram, *values = level.find(self.contexts(gram, bounds), word)
            found.append(values)
        return word, n, gram, found

    def log_probabilities(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count in training, its log10 share of all, and the model's log10 probability."""
        _, n, _, found = self.search(tokens, bounds)
        p = base = (n + 0.5) / (self.words.total + 0.5 * (self.words.entries + 1))
        for share, rest in found:
            p = share + rest * p
        return n, np.log10(base), np.log10(p)


def fill(level: Level, documents: DataFrame, folder: str, keys_of: Callable) -> None:
    """Count the parts and keys that keys_of(tokens, bounds) gives over all texts, and write the level's files."""
    root = _mounted(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, bounds in gathered(batches):
            part, keys = keys_of(tokens, bounds)
            for number, where in by_part(part):
                entries = packed(*np.unique(keys[where], return_counts=True))
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([entries], pa.binary())], ["part", "entries"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for number, entries in zip(batch.column("part").to_pylist(), batch.column("entries")):
                held.setdefault(number, []).append(entries.as_py())
        while held:
            number, entries = held.popitem()
            keys, n = map(np.concatenate, zip(*map(unpacked, entries)))
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, n = keys[first], np.add.reduceat(n, first)
            os.makedirs(root, exist_ok=True)
            path = f"{root}/{uuid.uuid4().hex}"  # a task that runs again writes anew
            arrays, successors = level.arrays(number, keys, n)
            save(path, arrays)
            often = np.flatnonzero(n > level.often)
            rows = [("file", number, path, int(n.sum()), len(keys)),
                    *(("frequent", number, None, int(i), int(n[i])) for i in often),
                    *(("successors", None, None, rank, size) for rank, size in successors)]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64()))], ["what", "part", "path", "at", "n"])

    counted = documents.select("text").mapInArrow(count, "part int, entries binary").repartitionById(level.parts, "part")
    made = written(counted.mapInArrow(write, "what string, part int, path string, at bigint, n bigint"), "model-files")
    for row in made.where("what = 'file'").orderBy("part").collect():
        level.files[row.part] = (row.path, level.entries)
        level.entries, level.total = level.entries + row.n, level.total + row.at
    frequent = sorted((level.files[row.part][1] + row.at, row.n) for row in made.where("what = 'frequent'").collect())
    if frequent:
        level.frequent, level.frequent_n = np.array(frequent, np.int64).T.copy()
    for rank, n in made.where("what = 'successors'").groupBy("at").agg(F.sum("n")).collect():
        level.spread_rest[rank] = DISCOUNT * n / level.spread_n[rank]


def train(documents: DataFrame, order: int = ORDER, file_tokens: int = FILE_TOKENS, frequent: int = FREQUENT) -> Model:
    """Count the texts of documents into a trie.

    file_tokens: tokens counted into one file on average. frequent: contexts that
    occur more often have their successors spread over all files of a level.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "language-model")
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    words = Words(1 + size // (8 * file_tokens), frequent)
    fill(words, documents, folder, lambda tokens, bounds: words.keys(tokens))
    model = Model(words)
    for _ in range(2, order + 1):
        level = Grams(1 + words.total // file_tokens, (model.levels or [words])[-1], max(1, words.entries))

        def keys_of(tokens: np.ndarray, bounds: np.ndarray, level: Grams = level) -> tuple[np.ndarray, np.ndarray]:
            word, _, gram, _ = model.search(tokens, bounds)
            context = model.contexts(gram, bounds)
            return level.keys(context[context >= 0], word[context >= 0])

        fill(level, documents, folder, keys_of)
        model.levels.append(level)
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (by word counts alone) and score of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, bounds in gathered(batches):
            n, base, p = model.log_probabilities(tokens, bounds)
            each = lambda x: np.add.reduceat(x, bounds[:-1])  # every text has an end token
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(each((n > 0).astype(np.int64))),
                 pa.array(np.full(rows.num_rows, model.words.total, np.int64)), pa.array(each(base)), pa.array(each(p))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def language_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score(documents, train(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
