"""URL rules and vector searches against plain versions of the same rules."""

from __future__ import annotations

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from cohort_release.llm import metric_tree, url_filter
from cohort_release.llm.vectors import usable_vectors


def test_judged_pages_match_the_statement(spark, root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(root, name)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
        expected = con.sql(url_filter.JUDGED_PAGES_SQL).fetchall()
        assert sorted(map(tuple, url_filter.judge_pages(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_odd_urls_and_no_rules(spark):
    urls = [None, "", "no scheme", "http://ORG", "http://a.org/fr/x?y", "x://net/", "http://evil.com/?u=http://a.net/", "http://a.net"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, path string, verdict string")
    found = {r.url: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found["http://a.org/fr/x?y"] == ("a.org", "/fr/x", "org/fr/")
    assert found["x://net/"] == ("net", "/", "net/")
    assert found["http://ORG"] == ("org", "", None) and found["http://a.net"] == ("a.net", "", None)
    assert found["http://evil.com/?u=http://a.net/"] == ("evil.com", "/", None)
    assert found[None] == found[""] == found["no scheme"] == ("", "", None)
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(urls)


def _vectors(spark, n=400):
    chance = np.random.default_rng(4)
    values = chance.integers(-9, 9, (n, 6)).astype(float)
    values[50:90] = values[50]
    rows = [(i, values[i].tolist()) for i in range(n)]
    odd = [(n, None), (n + 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (n + 2, [float("nan")] * 6), (n + 3, [float("inf")] * 6), (7, values[7].tolist())]
    return rows + odd[-1:], usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", "v")


def _nearest(rows, query, count):
    own = np.array(rows[query][1])
    best = sorted((-float(np.dot(own, v)), i) for k, (i, v) in enumerate(rows) if k != query)[:count]
    return [(i, -s) for s, i in best]


def test_metric_trees_find_the_exact_best(spark):
    rows, vectors = _vectors(spark)
    found = metric_tree.largest_products(vectors, F.col("vec_id") % 10 == 0, 5, tree_rows=90, page=8, fan=4, query_block=15).collect()
    for query in range(0, 400, 10):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(i, s) for _, i, s in own] == _nearest(rows, query, 5)
