"""Token counts, tokenizer alignment and spelling variants against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandgrid.llm import spelling, token_alignment, token_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The cat's hat, 12 345 cats!  Two  spaces\n\n\tand a tab ", None, "", " ", "\n", "Überraschung für naïve Ärzte", "日本語のテキスト and 🚕🚕 taxis",
    "plain <|endoftext|> inside<|endoftext|>", "</s>[INST] ok", "under▁score", "x" * 5000 + " " + "long word " * 3000, "The cat's hat, 12 345 cats!", "a\u0000b\r\nc",
]
ROWS = [(i if i != 4 else None, text, "x") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "repeated id")]
SCHEMA = "doc_id long, text string, row string"


def test_counts_equal_those_of_whole_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    whole = Tokenizer.from_file(FILES[0])
    got = Counter(map(tuple, token_counts.count_tokens(docs, FILES[0], limit=20).collect()))
    sizes = [(i, len((text or "").encode()), len(whole.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in ROWS]
    assert got == Counter((i, size, n, n > 20) for i, size, n in sizes)
    assert token_counts.count_tokens(docs.limit(0), FILES[0]).count() == 0


def test_texts_are_counted_without_a_shuffle(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "docs"))
    counted = token_counts.count_tokens(spark.read.parquet(str(tmp_path / "docs")), FILES[0])
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_other_tokenizers_are_refused(spark):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    with pytest.raises(Exception, match="not a plain byte-level BPE tokenizer"):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()


def _groups(text):
    """Groups of one text, found by walking both encodings character by character."""
    if not text or "▁" in text:  # a piece writes a space like this character
        return []
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
    ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()  # one character for each byte
    ends_b = np.cumsum(size_b).tolist()
    both, groups, i, j = sorted(set(ends_a) & set(ends_b)), [], 0, 0
    for end in both:
        k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append((ids_a[i:k], ids_b[j:m]))
        i, j = k, m
    return groups


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "_CROWDED", 6)
    rows = [row for row in ROWS if row[1] is None or len(row[1]) < 5000]
    groups = [_groups(text) for _, text, _ in rows]
    linked = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    holders = Counter(pair for pairs in linked for pair in pairs)
    highest: Counter = Counter()
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (i, _, _), g, pairs in zip(rows, groups, linked, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        best = sum(n for pair, n in pairs.items() if holders[pair] == highest[pair[0]])
        sums = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()), best, sum(n * holders[p] for p, n in pairs.items()))
        expected.append((i, *sums, hashlib.sha256(text.encode()).hexdigest() if g else ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, token_alignment.alignment_report(docs, *FILES).collect())) == Counter(expected)
    assert token_alignment.alignment_report(docs.limit(0), *FILES).count() == 0


def test_galloping_finds_every_common_end():
    rng = np.random.default_rng(1)
    for n, m in [(0, 5), (5, 0), (1, 1), (40, 900), (300, 310), (500, 3)]:
        a, b = (np.sort(rng.choice(1000, k, replace=False)) for k in (n, m))
        in_a, in_b = token_alignment.common_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_galloping_looks_at_few_values_where_the_lists_drift_apart():
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, places):
            seen.append(np.size(places))
            return np.asarray(self)[places]

    steps = np.random.default_rng(2).integers(1, 9, 20_000)
    steps[:10_000] *= 3  # one half is thinner than the other
    short, long = np.cumsum(steps), np.arange(0, steps.sum() + 5, 4)
    assert (token_alignment.gallop(short, long.view(Watched)) == np.searchsorted(long, short)).all()
    assert sum(seen) < 8 * len(short)


def _distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))): rng.choice([1, 2, 4, 8, 8, 16, 60]) for _ in range(500)}
    words |= {"aaaaaaaa": 5, "aaaaaaa": 10, "aaaaaa": 20, "aaaaa": 40, "abc": 9, "ab": 3, "a" * 3000: 2, "a" * 3001: 7}
    near = {w: [x for x in words if min(len(w), len(x)) > 3 and _distance_is_one(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    expected = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    counts = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    assert set(map(tuple, spelling.spelling_forms(counts).collect())) == expected
    assert spelling.spelling_forms(counts.limit(0)).count() == 0


def test_no_join_of_words_sends_a_whole_table_around(spark):
    counts = spark.createDataFrame([("walter", 9), ("walte", 3), ("wolter", 2)], "word string, n long")
    for df in (spelling.near_words(counts), spelling.spelling_forms(counts)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRAßE straße2straße ÉTÉS"), (2, None), (None, "Étés étés")], "doc_id long, text string")
    got = spelling.word_counts(spelling.letter_runs(docs), min_length=4, min_count=1)
    assert dict(map(tuple, got.collect())) == {"straße": 4, "ÉtÉs": 1, "Étés": 1, "étés": 1}


def test_pivots_are_the_cheapest_pairs_apart():
    assert spelling.pivots([(0, 5), (1, 1), (2, 2), (5, 9)]) == [0, 2]
    assert spelling.pivots([(1, 1), (2, 1), (3, 1)]) == [1, 3]
