"""URL rules, boilerplate lines and source mixing on small made-up tables."""

from pyspark.sql import functions as F

from demandgrid.llm import line_dedup, mixing, url_filter


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(universe, universe.where("cast(key as int) % 97 = 5"))
    found = universe.where(cascade.contains(F.col("key")))
    assert len(cascade.levels) > 1
    assert found.count() == found.where("cast(key as int) % 97 = 5").count() == universe.where("cast(key as int) % 97 = 5").count()


def test_longest_rule_wins(spark):
    urls = [
        "http://A.Example.NET/en/1", "https://x.net/?q=http://y.org/fr/", "ftp://example.com/de/?x#y", "http://notnet/a", "http://b.org/fr/", "no scheme", None, "http://", "http://example.net",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(list(url_filter.DEFAULT_RULES), "action string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("x.net", "/", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("notnet", "/a", None, "allow"),
        4: ("b.org", "/fr/", "org/fr/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("example.net", "", None, "allow"),
    }
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_lines_are_judged_within_their_site(spark):
    rows = [(i, f"own {i}\nmenu \n\nmenu", "a", 1) for i in range(10)] + [(i, f"text {i}\nmenu", "b", 1) for i in range(100, 300)]
    rows[-1] = (299, "menu", "b", 1)
    rows += [(1000, None, "a", 1), (1001, "", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _listed int")
    clean = line_dedup.drop_boilerplate(docs.where("source is null or source = 'a' or doc_id < 103"), max_share=0.5, min_pages=3, dropped="n")
    got = {r.doc_id: (r.text, r.n) for r in clean.collect()}
    assert got[3] == ("own 3\n", 2) and got[1000][0] is None and got[1001] == ("", 0) and got[101] == ("text 101", 1)
    assert clean.columns == [*docs.columns, "n"]
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_small_sites_lose_their_menu_but_no_copied_page(spark):
    rows = [(1, "menu\none", "small"), (2, "menu\ntwo", "small"), (3, "menu\ncopied", "small"), (4, "menu\ncopied", "small")]
    clean = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "one", 2: "two", 3: "copied", 4: "copied"}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "big", i) for i in range(900)] + [(i, "one two three", "small", i) for i in range(900, 910)]
    rows += [(5, "same row", None, 0)] * 30 + [(2000, None, "empty", 0), (None, "a b", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mixing.mix_sizes(docs)
    assert mixed.count() == len(rows)
    per = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in per)
    assert abs(sum(r.target for r in per) - total) < 1e-6
    for r in per:
        assert r.target <= 3 * r.source_size + 1e-9
        assert abs(r.taken - r.target) <= 31
    assert mixed.where("taken > 3 * size").count() == 0
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sizes(docs).collect(), key=str)
    words = mixing.mix_documents(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == {r.source: r.taken for r in per if r.taken}
    assert mixing.mix_sizes(docs.limit(0)).count() == 0
