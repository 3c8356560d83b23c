"""Spelling variants against all pairs of words."""

import numpy as np

from wattflow.llm.ordering import written
from wattflow.llm.spelling import neighbours, shared_grams, unaffected_before, variants, vocabulary, runs


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(words):
    forms, near = {}, {}
    for word, n in words.items():
        others = [other for other in words if _one_edit(word, other)]
        near[word] = len(others)
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 10 * n:
            forms[word] = best
    out = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (forms.get(word), root, n, near[word], words.get(forms.get(word)))
    return out


def test_variants_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    parts = ["tion", "ment", "the", "an", "é", "ou", "ing", "aa"]
    words = {}
    for _ in range(120):
        word = "".join(random.choice(parts, 4))
        for n in (20_000, 900, 40, 3):
            words.setdefault(word, n)
            at, letter = int(random.integers(len(word))), str(random.choice(list("abtnéÿ")))
            word = [word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]][int(random.integers(3))]
    # A chain of four forms, and equally frequent neighbours.
    words |= {"zzzzzzz": 200_000, "zzzzzzy": 20_000, "zzzzzxy": 2_000, "zzzzwxy": 200, "zzzvwxy": 20, "qqqqqqq": 2, "qqqqqqb": 50, "qqqqqqa": 50}
    got = variants(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(3)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == _plain(words)
    assert len(got) == len(words)


def test_words_one_edit_apart_share_unaffected_grams():
    frequent = {"th", "the", "he", "^t", "an", "ana"}
    for a, b in [("thethean", "thethan"), ("thethean", "thxthean"), ("thethean", "hethean"), ("ananana", "anananaa")]:
        assert shared_grams(a, frequent) & shared_grams(b, frequent)
    assert unaffected_before("^thean$", frequent)[:4] == [0, 0, 0, 3]  # ^t is frequent, so the first gram is ^th


def test_lists_of_a_small_vocabulary_are_not_broadcast(spark):
    """A vocabulary below the broadcast threshold has lists far above it."""
    words = written(spark.createDataFrame([("unlikely", 20), ("unlikly", 2)], "word string, n bigint"), "words")
    near = neighbours(words)
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in near.collect()} == {("unlikely", "unlikly", 2), ("unlikly", "unlikely", 20)}


def test_words_of_documents(spark):
    rows = [(1, "Ünlike UNLIKELY unlikely, 12unlikely34 short"), (2, None), (3, ""), (4, "Éclairées éclairées"), (5, "unlikely_unlikely")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.word: r.n for r in vocabulary(runs(df)).collect()} == {"unlikely": 5}
    assert variants(vocabulary(runs(df.where("doc_id = 2")))).collect() == []
