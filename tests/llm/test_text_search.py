"""Near copies, benchmark text and repeated passages against brute force on invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from demandgrid.llm import decontamination, ngram_join, phrase_fingerprint
from demandgrid.llm.hashing import words

DOCS = "doc_id long, text string, node int"


def _text(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


def _edited(rng: random.Random, text: list[str], n: int) -> list[str]:
    text = list(text)
    for i in rng.sample(range(len(text)), n):
        text[i] = "edit" + str(rng.random())[2:]
    return text


def test_near_copies_form_one_class(spark):
    rng = random.Random(1)
    base = _text(rng, 150)
    rows = [(i, " ".join(_edited(rng, base, i % 5)), 0) for i in range(60)]
    rows += [(i, " ".join(_text(rng, 80)), 0) for i in range(60, 80)]
    rows += [(70, rows[70][1], 0), (81, None, 0), (82, "", 0), (83, None, 0), (84, "two words", 0), (85, "Two, words!", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    sets = [ngram_join._gram_set(text, 5) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if both and both >= 0.8 * (len(a) + len(b) - both):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted((rows[i][0], min(r[0] for r, h in zip(rows, group, strict=True) if h == g)) for i, g in enumerate(group))
    found = ngram_join.similar_documents(docs)
    assert sorted((r.doc_id, r.class_id) for r in found.collect()) == expected
    assert found.where("is_first").count() == len(set(group))
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_every_similar_document_is_a_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rng = random.Random(5)
    base = _text(rng, 150)
    rows = [(i, " ".join(_edited(rng, base, i % 6)), 0) for i in range(90)]
    three = _text(rng, 200)
    rows += [(90 + i, " ".join(_edited(rng, three, 1)), 0) for i in range(3)]
    rows += [(93, rows[90][1], 0), (94, " ".join(_text(rng, 80)), 0), (95, None, 0)]
    sets = [ngram_join._gram_set(text, 5) for _, text, _ in rows]
    expected = {}
    for i, a in enumerate(sets):
        both = [len(np.intersect1d(a, b)) for b in sets]
        expected[i] = sum(i != j and c > 0 and c >= 0.8 * (len(a) + len(b) - c) for j, (b, c) in enumerate(zip(sets, both, strict=True)))
    assert [expected[i] for i in range(90, 96)] == [3, 3, 3, 3, 0, 0]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.n_links for r in found.collect()} == expected


def test_band_choice_reaches_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= ngram_join.MAX_HASHES


def test_benchmark_windows_are_found_whole(spark):
    rng = random.Random(2)
    item = _text(rng, 30)
    texts = {
        1: "Intro: " + " ".join(item[3:15]).upper() + ". end",
        2: " ".join(item[:9]),
        3: "tiny, ITEM",
        4: None,
        5: "",
        6: " ".join(item) + " x " + " ".join(item),
    }
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (7, "tiny item"), (8, None), (9, "...")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination_report(docs, items).collect()}
    assert got == {1: (14, 12, ["7"]), 2: (9, 0, []), 3: (2, 2, ["7"]), 4: (0, 0, []), 5: (0, 0, []), 6: (61, 60, ["7"])}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 4, 5}
    assert decontamination.contamination_report(docs, items.limit(0)).where("contaminated").count() == 0


def test_proximity_finds_terms_in_any_order(spark):
    docs = spark.createDataFrame([(1, "beta x x alpha"), (2, "beta x x x x x x alpha")], "doc_id long, text string")
    index = decontamination.build_index(docs, spark.createDataFrame([(1, "alpha beta")], "item_id long, text string"))
    near = decontamination.proximity_matches(index, 4).join(index.documents, "doc")
    assert [r.doc_id for r in near.collect()] == [1]


def test_fingerprints_follow_shared_text():
    rng = random.Random(4)
    a, b = " ".join(_text(rng, 400)), " ".join(_text(rng, 400))
    one, half, other = (phrase_fingerprint.fingerprint_of(t) for t in (a, a[: len(a) // 2] + b[: len(b) // 2], b))
    likeness = phrase_fingerprint.likeness_of
    assert likeness(one, one) == 1 and likeness(one, half) > likeness(one, other) + 0.1
    assert phrase_fingerprint.fingerprint_of(None) == phrase_fingerprint.fingerprint_of("") == "" and likeness("", one) == 0
    assert phrase_fingerprint.phrase_ends("aababc") == [1, 3, 6]


def test_equal_words_hash_alike_anywhere():
    found = words("Über, the THE (the) über")[0]
    assert found[1] == found[2] == found[3] and found[0] != found[4] and len(words(None)[0]) == 0
