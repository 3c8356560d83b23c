"""The text operators against plain versions, over small texts with odd rows."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattflow.llm import (
    byte_bpe, decontamination, elias_fano, huffman, language_model, licences, near_duplicates, order_minhash, recurrent, sanitise,
    sharding, token_files, toxicity,
)
from wattflow.session import run_dir

ODD = ["", None, " ", "one", "Two words", "a  b \n\n c ", "é ünï 😀 日本語テキスト", "x" * 5000, "don't 12 ½ ²", "tab\tand\x1cunit"]


def _documents(spark, texts, first=0):
    rows = [(first + i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)


def _prose(seed, n, words=400):
    random = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in random.integers(0, words, n))


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# Fingerprints ---------------------------------------------------------------------------


def test_fingerprints_follow_order_and_repeats(spark):
    a, b = _prose(1, 300), _prose(2, 300)
    half = a[: len(a) // 2] + b[: len(b) // 2]
    words = a.split()
    texts = [a, a, half, b, " ".join(words[150:] + words[:150]), " ".join(sorted(words))]
    df = _documents(spark, texts).withColumn("s", order_minhash.order_minhash(F.col("text")))
    first = df.where("doc_id = 0").select(F.col("s").alias("t"))
    near = {r.doc_id: r.near for r in df.crossJoin(first).select("doc_id", order_minhash.likeness(F.col("s"), F.col("t")).alias("near")).collect()}
    assert near[0] == near[1] == 1.0
    assert 0.3 < near[2] < 0.8 and near[3] < 0.2 and near[5] < 0.2
    assert near[4] < 1.0  # the same runs in another order


def test_reflowed_texts_keep_their_fingerprint(spark):
    text = _prose(5, 200)
    rows = spark.createDataFrame([(text, f"\n {text.replace(' ', chr(10))}\t"), (text, text.replace(" ", "  "))], "a string, b string")
    signatures = order_minhash.order_minhash
    got = rows.select(order_minhash.likeness(signatures(F.col("a")), signatures(F.col("b"))).alias("x")).collect()
    assert [r.x for r in got] == [1.0, 1.0]


def test_every_document_meets_the_next(spark):
    df = _documents(spark, ODD)
    got = _rows(order_minhash.with_next(df, ["text"]))
    assert [got[i].next_text for i in range(len(ODD))] == ODD[1:] + ODD[:1]
    assert order_minhash.with_next(df.limit(0), ["text"]).count() == 0


# Tokens ---------------------------------------------------------------------------------


def test_relational_bpe_equals_the_library(tokenizers):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD] + [_prose(3, 200), " lead", "trail ", "a\n b", "<|endoftext|>"]
    coder = byte_bpe.RelationalBpe(ranks)
    ids = coder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_new_words_are_split_together_and_merged_in_one_query(tokenizers, monkeypatch):
    coder = byte_bpe.RelationalBpe(byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"))
    texts, split, asked = [_prose(seed, 300) for seed in range(3)], [], []
    pattern, database = coder.pattern, coder.database

    class Counted:
        def findall(self, text):
            split.append(text)
            return pattern.findall(text)

        def __getattr__(self, name):
            if name in ("sql", "execute"):
                asked.append(name)
            return getattr(database, name)

    coder.pattern = coder.database = Counted()
    monkeypatch.setattr(byte_bpe, "DECODED", 7)  # texts are then decoded in several parts
    ids = coder.encode(texts)
    assert len(split) <= len(texts) + 1 and len(asked) == 1
    assert coder.decode(ids) == [text.encode() for text in texts] and len(asked) == 2


def test_encoding_keeps_other_columns(spark, tokenizers):
    df = _documents(spark, ODD).withColumn("ids", F.lit("clash"))
    got = _rows(byte_bpe.encode_documents(df, f"{tokenizers}/byte_bpe_multi_50k.tiktoken"))
    assert all(bytes(got[i].decoded) == (t or "").encode() and got[i].lang == "en" for i, t in enumerate(ODD))


@pytest.mark.parametrize("ids", [[], [7], [7] * 3000, list(range(5000)), [1, 2, 2, 3, 3, 3, 3]])
def test_huffman_round_trip(ids):
    ids = np.array(ids, np.uint16)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=65536))
    assert lengths.max(initial=0) <= huffman.LONGEST and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    code = huffman.Code(lengths)
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_length_limit_costs_least():
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3).tolist()) == [2, 2, 3, 3, 3, 3]


def test_token_files_hold_what_the_library_gives(spark, tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    library.encode_special_tokens = True
    folder = run_dir(spark, "tokens")
    texts = ODD + ["IT'S The ab's.,", "<|endoftext|> end", _prose(4, 3000)]
    total = token_files.write_token_files(_documents(spark, texts), f"{tokenizers}/word_bpe_49k.json", 2, folder)
    got, start = _rows(token_files.read_token_files(spark, folder)), 0
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want and (got[i].start, got[i].n_tokens) == (start, len(want))
        start += len(want)
    assert total == start


def test_piecewise_ids_equal_the_library_on_random_signs(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    # Marks that join the letter before them, capitals that grow when lowered, and signs outside ASCII.
    signs = [*"ab S'.,1 \n-%", "\u00e9", "\u0301", "\u0130", "\u00b2", "\u2019", "\u03a3", "\u00a0", "\u0345", "\u200d", "\U0001f600"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(signs, 30)) for _ in range(3000)]
    got = token_files.PieceTokenizer(path).encode(pa.array(texts))
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u2").tolist() for x in got] == [x.ids for x in want]


# Search in texts ------------------------------------------------------------------------


def test_licence_phrases_and_templates(spark):
    texts = ODD + ["All rights\nRESERVED. cc-by", "we are licensed under the apache licence version 2.0 today " + _prose(5, 50),
                   _prose(6, 60) + " Released under the MIT License. " + _prose(7, 60), "rights all reserved"]
    got = _rows(licences.licence_scan(_documents(spark, texts)))
    n = len(ODD)
    assert (got[n].n_words, got[n].n_base, got[n].first_word, got[n].last_word, got[n].base_labels) == (5, 2, 0, 3, "cc-by,reserved")
    assert "apache-2.0" in got[n + 1].labels and got[n + 1].n_base == 0 and "mit" in got[n + 2].labels
    assert got[n + 3].labels == "" and got[n + 3].score == 0 and got[0].first_word is None


def test_licences_are_told_apart_by_name(spark):
    notices = {"Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Licensed under CC BY-SA 4.0. nc": "cc-by,cc-by-sa",
               "Released under the Apache License.": "", "Released under the MIT Licence.": "mit", "Released under the License mit.": "",
               "Licensed under the Apache License, Version 2.0.": "apache-2.0"}
    got = _rows(licences.licence_scan(_documents(spark, list(notices))))
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())


def test_decontamination_survives_a_substitution(spark):
    items = [_prose(10 + i, 30, 10_000) for i in range(4)] + ["just five words of text", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    changed = items[1].split()
    changed[9] = changed[20] = "other"
    texts = ODD + [_prose(20, 200) + " " + items[0].upper() + " tail", " ".join(changed), _prose(21, 300), "x just five words of text y", items[2][:40]]
    df, n = _documents(spark, texts), len(ODD)
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(df, benchmark).collect()}
    assert set(found) == {(n, 0), (n + 1, 1), (n + 3, 4)}
    assert (found[n, 0].first_word, found[n, 0].last_word) == (200, 229) and found[n + 1, 1].shared_words == 28
    clean = decontamination.without_benchmark(df, benchmark)
    assert clean.columns == df.columns and clean.count() == len(texts) - 3


def test_replaced_words_hide_no_short_item():
    for n in (5, 7, 9, 10, 12, 13, 15, 16, 20, 29):
        words = _prose(n, n, 10_000).split()
        index = decontamination.SeedIndex([0], [" ".join(words)])
        replaced = [(i, j) for i in range(n) for j in range(i, n if n >= 15 else i + 1)]
        texts = [" ".join(["before", *("other" if k in pair else w for k, w in enumerate(words)), "after"]) for pair in replaced]
        found = index.overlaps(decontamination.words_of(pa.array(texts), decontamination.ALPHANUMERIC))
        assert sorted(t for t, *_ in found) == list(range(len(texts)))
    assert not decontamination.SeedIndex([0], ["four words and more"]).overlaps(
        decontamination.words_of(pa.array(["four words or more"]), decontamination.ALPHANUMERIC))


def _plain_groups(texts, percent):
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append({tuple(w[i: i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label] if label[j] < label[i] else [label[i] if x == label[j] else x for x in label]
    return sets, label


def test_near_duplicates_equal_all_pairs(spark):
    random, texts = np.random.default_rng(5), list(ODD)
    for family in range(6):
        base = _prose(30 + family, 200, 5000).split()
        for copy in range(12):
            words = list(base)
            for at in random.integers(0, len(words), random.integers(0, 8)):
                words[at] = f"edit{random.integers(1_000_000)}"
            texts.append(" ".join(words))
    texts += ["ONE", texts[-1], texts[-1]]
    sets, want = _plain_groups(texts, 85)
    df = _documents(spark, texts)
    got = _rows(near_duplicates.near_duplicate_groups(df))
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.without_near_duplicates(df.union(df.where("doc_id < 3")), 85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == df.columns


def _luhn(digits):
    return sum(int(c) * (1 + i % 2) - (9 if int(c) * (1 + i % 2) > 9 else 0) for i, c in enumerate(reversed(digits))) % 10 == 0


def _plain_entities(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                out.append((m.start(), order, m.end(), m[0]))
    return sorted(out)


def test_personal_data_equals_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    texts = ODD + ["😀 a@b.cc_x@y.zz, .@-.-", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1 1.2.3", "4111 1111-1111 1111 and 4111111111111112 1 4111111111111111",
                   "+1 (017) 555-7713. +12 +1+2345678901", "a" * 20_000 + "@", "1-" * 9000, "x@y.z" * 50, "+49 4111111111111111 a@1.2.3.4"]
    df = _documents(spark, texts).withColumn("e", sanitise.entities(F.col("text")))
    got = _rows(df)
    assert all([tuple(e) for e in got[i].e] == _plain_entities(text) for i, text in enumerate(texts))


def test_words_that_give_a_person_away_go(spark):
    # An invented person.
    texts = [f"{_prose(50 + i, 12)} Zebediah writes from zeb@mail.example today {_prose(80 + i, 12)}" for i in range(6)]
    texts += [_prose(100 + i, 40) + " writes from home today" for i in range(200)] + ODD
    df = _documents(spark, texts)
    got = _rows(sanitise.sanitised(df))
    assert all("Zebediah" not in got[i].text and "[email]" in got[i].text and "writes from" in got[i].text for i in range(6))
    assert all(got[i].text == texts[i] for i in range(6, len(texts)))


def test_revealing_words_go_wherever_they_stand(spark):
    # An invented person, also named far from the address and in a text without one.
    texts = [f"{_prose(50 + i, 12)} Zebediah writes from zeb@mail.example today {_prose(80 + i, 40)}" for i in range(6)]
    texts[0] += " so says ZEBEDIAH"
    texts += ["é 😀 Zebediah, and zebediah's dog"] + [_prose(100 + i, 40) + " writes from home today" for i in range(400)]
    got = _rows(sanitise.sanitised(_documents(spark, texts)))
    assert got[0].text.endswith(" so says [term]") and got[6].text == "é 😀 [term], and [term]'s dog"
    assert all(got[i].text == texts[i] for i in range(7, len(texts)))


def test_names_beside_rare_addresses_go(spark):
    # Invented people, whose addresses occur once and twice.
    texts = ["Call Zebediah or zeb@mail.example today", "Call Philippa or phil@mail.example today", "today Philippa or phil@mail.example writes"]
    texts += [_prose(100 + i, 40) + " Call home today or writes" for i in range(400)]
    got = _rows(sanitise.sanitised(_documents(spark, texts)))
    assert [got[i].text for i in range(3)] == ["Call [term] or [email] today", "Call [term] or [email] today", "today [term] or [email] writes"]
    assert all(got[i].text == texts[i] for i in range(3, len(texts)))


# Models ---------------------------------------------------------------------------------


def test_elias_fano_finds_what_a_search_finds():
    random = np.random.default_rng(0)
    for n, highest in ((1, 5), (1000, 2**62), (5000, 5001), (3000, 100_000), (3000, 2**40)):
        keys = np.unique(np.concatenate([random.integers(0, highest, n), np.arange(min(n, highest))]))
        asked = np.concatenate([keys, random.integers(0, highest, 2000)])
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        sequence = elias_fano.Sequence(elias_fano.build(keys))
        assert (sequence.find(asked) == np.where(keys[at] == asked, at, -1)).all()
        assert (sequence.at(np.arange(len(keys))) == keys).all()


def test_language_model_counts_and_predicts(spark):
    texts = ["the cat sat", "the cat ran", "The dog sat", None, ""] * 4
    model = language_model.train(_documents(spark, texts), 3)
    got = _rows(language_model.score(_documents(spark, ["the cat sat", "sat the the", "bird", None]), model))
    total, vocabulary = 20 + 36, 6  # each text ends with a token of its own
    base = lambda *counts: sum(np.log10((c + 0.5) / (total + 0.5 * (vocabulary + 1))) for c in counts)
    assert got[0].base_score == pytest.approx(base(12, 8, 8, 20)) and got[2].base_score == pytest.approx(base(0, 20))
    assert (got[2].n_tokens, got[2].n_known, got[3].n_tokens, got[0].train_tokens) == (2, 1, 1, total)
    assert got[0].score > got[0].base_score and got[0].score > got[1].score
    words = _rows(language_model.score(_documents(spark, ["the " + w for w in ("the", "cat", "dog", "sat", "ran", "unseen")]), model))
    assert all(r.score < 0 for r in words.values())


def test_language_model_searches_equal_ngrams_once(spark, monkeypatch):
    model = language_model.train(_documents(spark, ["the cat sat on the mat", "the dog ran"]))
    find, asked = elias_fano.Sequence.find, []
    monkeypatch.setattr(elias_fano.Sequence, "find", lambda self, keys: asked.append(len(keys)) or find(self, keys))
    tokens, counts = language_model._tokens(pa.array(["the cat sat", "the dog"] * 500))
    p = model.log_probabilities(tokens, np.append(0, np.cumsum(counts)))[2].reshape(500, -1)
    assert (p == p[0]).all() and sum(asked) < 50


def test_language_model_knows_runs_of_three_seen_once(spark):
    model = language_model.train(_documents(spark, ["red fox runs", "blue fox sleeps", "blue cat runs", "red cat sleeps"]))
    got = _rows(language_model.score(_documents(spark, ["red fox runs", "red fox sleeps", "red fox cat"]), model))
    assert got[0].score > got[1].score + 0.1 and got[1].score > got[2].score + 0.1


def _plain_score(training, text, order=3, discount=0.75):
    """log10 probability of a text by counts in dictionaries."""
    split = lambda t: [*(t or "").lower().split(), None]
    counts = [{} for _ in range(order)]
    for words in map(split, training):
        for i in range(len(words)):
            for n in range(min(order, i + 1)):
                gram = tuple(words[i - n: i + 1])
                counts[n][gram] = counts[n].get(gram, 0) + 1
    total, after = sum(counts[0].values()), {}
    for level in counts[1:]:
        for gram, n in level.items():
            after.setdefault(gram[:-1], []).append(n)
    words, out = split(text), 0.0
    for i in range(len(words)):
        p = (counts[0].get((words[i],), 0) + 0.5) / (total + 0.5 * (len(counts[0]) + 1))
        for n in range(1, min(order, i + 1)):
            gram = tuple(words[i - n: i + 1])
            if found := after.get(gram[:-1]):
                p = max(counts[n].get(gram, 0) - discount, 0) / sum(found) + discount * len(found) / sum(found) * p
        out += np.log10(p)
    return out


@pytest.mark.parametrize("limits", [{}, {"file_tokens": 700, "frequent": 40}])
def test_language_model_equals_plain_counts(spark, limits):
    # "w0" is a third of all words, so it is a context spread over files once the limits are low.
    texts = [_prose(i, 40, 60).replace("w1", "w0 w0 w") for i in range(60)] + [None, "", "w0", "W0 w0 w0"] * 2
    asked = [*texts[:5], _prose(99, 50, 80), "w0 w0 new w0", "", None]
    model = language_model.train(_documents(spark, texts), **limits)
    got = _rows(language_model.score(_documents(spark, asked), model))
    assert [got[i].score for i in range(len(asked))] == pytest.approx([_plain_score(texts, text) for text in asked], rel=1e-3)
    assert not limits or (len(model.levels[1].files) > 1 and len(model.levels[1].spread) > 0)


def test_gradients_are_right():
    random = np.random.default_rng(1)
    x, real, labels = random.standard_normal((5, 4, 3)), random.random((5, 4)) < 0.8, np.array([0, 1, 1, 0])
    weights = {k: v.astype(np.float64) for k, v in recurrent.initial(3, 2).items()}
    _, slope = recurrent.gradients(weights, x, real, labels)
    for name, value in weights.items():
        at = tuple(random.integers(0, n) for n in value.shape)
        before, losses = value[at], []
        for change in (1e-5, -1e-5):
            value[at] = before + change
            losses.append(recurrent.gradients(weights, x, real, labels)[0])
        value[at] = before
        assert slope[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(9)
    insults = ["dolt", "oaf", "twit"]  # stand-ins for the test

    def text(i, toxic):
        words = _prose(1000 + i, int(random.integers(20, 200))).split()
        for _ in range(3 * toxic):
            words.insert(int(random.integers(len(words))), insults[int(random.integers(3))])
        return " ".join(words)

    kinds = [int(i % 4 == 0) for i in range(600)]
    df = _documents(spark, [text(i, k) for i, k in enumerate(kinds)] + ODD)
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i < 400], "doc_id bigint, toxic int")
    got = _rows(toxicity.with_toxicity(df, toxicity.learn(df, labels), "score"))
    right = sum((got[i].score >= 0.7) == bool(kinds[i]) for i in range(400, 600))
    assert right >= 190 and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.score == 0 for r in _rows(toxicity.with_toxicity(df, toxicity.learn(df, labels.where("toxic = 0")), "score")).values())


# Shards ---------------------------------------------------------------------------------


def test_shards_are_contiguous_and_even(spark):
    texts = [_prose(i, 1 + i % 50) for i in range(500)] + ODD
    got = sorted(sharding.balanced_shards(_documents(spark, texts), 8).collect(), key=lambda r: r.doc_id)
    sizes, largest = np.zeros(8), max(r.size for r in got)
    for r, text in zip(got, texts):
        assert (r.size, r.text_crc32) == (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        sizes[r.shard] += r.size
    assert [r.shard for r in got] == sorted(r.shard for r in got) and np.abs(sizes - sizes.sum() / 8).max() <= largest
    for shard in range(8):
        slots = [r.slot for r in got if r.shard == shard]
        assert slots == list(range(len(slots)))


def test_empty_tables(spark, tokenizers):
    none = _documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert sharding.balanced_shards(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert licences.licence_scan(none).count() == decontamination.benchmark_overlaps(none, benchmark).count() == 0
    assert sanitise.sanitised(none).count() == toxicity.with_toxicity(none, toxicity.learn(none, labels)).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0
    assert token_files.write_token_files(none, f"{tokenizers}/word_bpe_49k.json", 2, run_dir(spark, "none")) == 0
    assert decontamination.without_benchmark(_documents(spark, ODD), benchmark).count() == len(ODD)


def test_words_are_placed_in_very_long_texts(spark):
    random = np.random.default_rng(8)
    words = [f"{'Änß'[i % 3]}wort{i}" for i in range(400)]
    text = "".join(words[i] + str(random.choice([" ", "\n", ", 😀 ", "-"])) for i in random.integers(0, 400, 60_000))
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "row int, text string")
    chosen = spark.createDataFrame([(word.lower(),) for word in words[:20]], "word string")
    got = {(r.start, r.end): r.word for r in sanitise._places(rows, chosen).join(chosen, "word").collect()}
    assert got == {m.span(): m[0].lower() for m in re.finditer(r"[^\W_]{3,}", text) if m[0].lower() in {w.lower() for w in words[:20]}}


def test_sanitised_documents_keep_columns_of_any_name(spark):
    df = spark.createDataFrame([(1, "mail me@example.org now", "kept", 7)], "doc_id bigint, text string, row string, document int")
    out = sanitise.sanitised(df)
    assert out.columns == df.columns
    assert [tuple(r) for r in out.collect()][0][2:] == ("kept", 7)
