"""Every operator on irregular rows and on empty tables."""

import pytest
from pyspark.sql import functions as F

from tidyrent.llm import (
    decontamination, mixing, pseudo_likelihood, quality_network, quality_rules, repeated_passages, sharding, simhash,
    surrogates, url_filter,
)
from tidyrent.llm.tables import HASHES, labelled_texts, sampled_hashes

SCHEMA = ("doc_id long, text string, source string, size string, score string, fingerprint string, n_words string, "
          "shard string, removed string, doc string, quality string, target string, items string, entities string")
LONG = " ".join(f"word{i % 5000} and" for i in range(60_000))
TEXTS = [None, "", "  \n", "one", "Same text here for all.", "Same text here for all.", LONG, "é" * 300, "x" * 5000]


def rows(spark, empty):
    kept = [] if empty else [
        (None if i % 4 == 3 else i, t, None if i % 3 else "s", *["clash"] * 11) for i, t in enumerate(TEXTS)] * 2
    return spark.createDataFrame(kept, SCHEMA)


def labels(spark, empty):
    return spark.createDataFrame([] if empty else [(i, i % 2) for i in range(9)] + [(None, 1), (1, None)], "doc_id long, quality int")


def benchmark(spark, empty):
    return spark.createDataFrame([] if empty else [(1, "same TEXT here"), (None, None), (None, "one"), (2, "")], "item_id long, text string")


OPERATORS = {
    "near copies": (lambda s, d, e: simhash.near_duplicates(d), {"text"}),
    "network": (lambda s, d, e: d.withColumn("score", quality_network.fit_quality(d, labels(s, e))), set()),
    "mix plan": (lambda s, d, e: mixing.plan_mix(d), set()),
    "rules": (lambda s, d, e: quality_rules.apply_rules(d, labels(s, e)), set()),
    "contamination": (lambda s, d, e: decontamination.find_contamination(d, benchmark(s, e)), set()),
    "passages": (lambda s, d, e: repeated_passages.remove_repeated_passages(d), set()),
    "surrogates": (lambda s, d, e: surrogates.replace_distinctly(d, b"key"), set()),
    "likelihood": (lambda s, d, e: pseudo_likelihood.score_pseudo_likelihood(d), set()),
    "shards": (lambda s, d, e: sharding.shard_corpus(d, 4), set()),
}


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", OPERATORS)
def test_keeps_every_row_and_column(spark, name, empty):
    operator, replaced = OPERATORS[name]
    docs = rows(spark, empty)
    result = operator(spark, docs, empty)
    assert set(docs.columns) - replaced <= set(result.columns)
    assert len(result.columns) == len(set(result.columns))
    assert result.select("doc_id", "source").exceptAll(docs.select("doc_id", "source")).isEmpty()
    assert len(result.collect()) == docs.count()


def test_row_removing_operators_keep_the_columns(spark):
    for empty in (False, True):
        docs = rows(spark, empty)
        assert mixing.mix_sources(docs).columns == docs.columns
        once = simhash.drop_near_duplicates(docs)
        assert once.columns == docs.columns and once.count() <= len(TEXTS)


def test_different_texts_without_own_ids_all_stay(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(80)) for topic in ("sea", "wood", "hill", "town", "lake", "road")]
    docs = spark.createDataFrame([(None if i < 3 else 7, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(texts)


def test_repeated_ids_give_one_row_to_learn_from(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i}") for i in range(300)], "doc_id long, text string")
    marks = spark.createDataFrame([(i % 3, int(i % 3 > 0 or i < 30)) for i in range(300)], "doc_id long, quality int")
    got = labelled_texts(docs, marks, "quality", 1000).collect()
    assert sorted(map(tuple, got)) == [(0, "text 0", 0), (1, "text 1", 1), (2, "text 101", 1)]


def test_samples_keep_their_size_however_many_rows_there_are():
    for rows in (1, 4000, 4001, 10**9, 10**12, 10**15):
        assert abs(sampled_hashes(4000, rows) / HASHES * rows - min(rows, 4000)) < 1
    assert sampled_hashes(4000, 0) == 0


def test_listed_urls_block_pages_and_false_hits_do_not(spark, monkeypatch):
    # A filter with all bits set passes every page to the exact join.
    bloom = url_filter.blocked_bloom
    full = lambda listed: (bloom(listed)[0].withColumn("word", F.lit(-1).cast("long")), bloom(listed)[1])
    pages = spark.createDataFrame([(i, f"http://host{i}.org/page?utm_source=x&id={i}") for i in range(300)], "page_id long, url string")
    listed = spark.createDataFrame([(f"https://HOST{i}.org:443/page/?id={i}#top",) for i in range(0, 300, 20)], "url string")
    for chosen in (bloom, full):
        monkeypatch.setattr(url_filter, "blocked_bloom", chosen)
        judged = url_filter.filter_urls(pages, listed)
        assert {r.page_id for r in judged.filter("verdict = 'block'").collect()} == set(range(0, 300, 20))
        assert judged.count() == 300


def test_urls(spark):
    urls = [(1, None), (2, ""), (3, "no scheme"), (None, "http://A.net"), (4, "HTTP://b.A.NET:80/x/?utm_source=a#f"), (4, "ftp://c.org/y?b=1&a=2")]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("verdict", F.lit("clash"))
    listed = spark.createDataFrame([("http://c.org/y/?a=2&b=1",), (None,), ("",)], "url string")
    got = sorted((str(r.page_id), r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed).collect())
    assert got == sorted([
        ("1", "", "", None, "allow"), ("2", "", "", None, "allow"), ("3", "", "", None, "allow"),
        ("None", "a.net", "", None, "allow"), ("4", "b.a.net:80", "/x/", None, "allow"), ("4", "c.org", "/y", None, "block")])
    assert url_filter.filter_urls(pages.limit(0), listed.limit(0)).count() == 0
