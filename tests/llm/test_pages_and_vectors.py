"""Page text, revisits of pages and nearest vectors, on small made-up rows."""

import datetime
import time

import numpy as np
from pyspark.sql import functions as F

from clinicflow.llm import neighbours, page_text, revisits
from clinicflow.llm.sample_pages import labelled_pages


def test_page_model_labels_unseen_pages():
    model = page_text.train(labelled_pages(300))
    right = [a == b for blocks, labels in labelled_pages(100, seed=99) for a, b in zip(model.main_blocks(blocks), labels, strict=True)]
    assert np.mean(right) > 0.97


def test_page_text_of_odd_pages(spark):
    model = page_text.train(labelled_pages(300))
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title &amp; more</h1><p>First\n  part <b>bold<br>next</p>"
            "<script>var t='</p>'</script><p>Second.</article><div class='comments'><p>I disagree.</p></div><footer>&copy; us</footer>")
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<<<>>> < p", 5), (5, "u", "<article><p>" + "long words " * 50_000, 5)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = {r["page_id"]: r for r in page_text.extract_text(df, model).collect()}
    assert found[1]["text"] == "Title & more\n\nFirst part bold next\n\nSecond."
    assert found[2]["text"] == found[3]["text"] == "" and found[5]["n_chars"] == 11 * 50_000 - 1 and len(found) == 5
    assert page_text.extract_text(df.limit(0), model).count() == 0


def test_canonical_urls(spark):
    urls = ["https://www.Site.org:443/a/?utm_source=x&b=2&a=1#top", "http://site.org/a?a=1&b=2", None, ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(revisits.canonical_url(df["u"])).collect()] == ["site.org/a?a=1&b=2"] * 2 + [None, ""]


def at(second):
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://a.org/", at(0), 200, {"ETag": '"x"', "Server": "s", "Date": "d0"}, "old"),
        (2, "https://a.org", at(10), 200, {"etag": 'W/"y"', "Server": "s"}, "new"),
        (3, "http://a.org", at(5), 304, {"ETag": '"x"', "Date": "d1", "Server": "other"}, None),
        (4, "http://a.org", at(10), 304, {"ETag": '"x"'}, None),  # at the moment of a response: the one before counts
        (5, "http://a.org", at(11), 304, {"ETag": '"y"'}, None),
        (6, "http://a.org", at(12), 304, {"ETag": '"z"'}, None),
        (7, "http://b.org", at(12), 304, None, None),
        (8, None, at(12), 304, None, None),
        (9, "http://a.org", None, 304, None, None),
        (10, "http://a.org", at(20), 304, None, None),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string, outcome string")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r["response_id"], r["outcome"], r["body"]) for k, r in found.items()} == {
        3: (1, "resolved", "old"), 4: (1, "resolved", "old"), 5: (2, "resolved", "new"), 6: (2, "changed", None),
        7: (None, "no_response", None), 8: (None, "no_response", None), 9: (None, "no_response", None), 10: (2, "resolved", "new")}
    assert found[3]["headers"] == {"etag": '"x"', "server": "s", "date": "d1"}
    assert revisits.resolve_revisits(df.limit(0)).count() == 0


def test_as_of_agrees_with_a_scan_of_a_hot_key(spark):
    rng = np.random.default_rng(4)
    times = sorted({int(t) for t in rng.integers(0, 10_000, 3000)})
    rows = [("hot", t, t if rng.random() < 0.2 else None) for t in times] + [("cold", 5, None)]
    found = {(r["k"], r["t"]): r["v"] for r in revisits.as_of(spark.createDataFrame(rows, "k string, t long, v long"), "k", "t", "v").collect()}
    last = None
    for k, t, v in rows[:-1]:
        assert found[k, t] == last
        last = v or last
    assert found["cold", 5] is None


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 8)).round(1)
    x[50:90] = x[50]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [None] * 8, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(df, df.filter("vec_id % 10 = 0"), block=70, query_block=7).toPandas()
    assert found["query_id"].nunique() == 30
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(np.square(x - x[query]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:10]
        own = own.sort_values("rank")
        assert own["vec_id"].tolist() == order and np.allclose(own["score"], distance[order], atol=0)
    assert len(neighbours.nearest_neighbours(df.limit(3), df.filter("vec_id = 0")).collect()) == 2
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_broken_pages_are_read_in_one_go():
    start = time.monotonic()
    for page in ("<a " * 330_000, "<a '" * 250_001 + ">", '<a "' * 250_001, "<!" * 500_000):
        page_text.page_blocks(page)
    assert time.monotonic() - start < 60
    assert [b.text for b in page_text.page_blocks("<p>one</p><!-- a > b")] == ["one"]
    assert [b.text for b in page_text.page_blocks("<p>one</p><script>a > b")] == ["one"]
    assert [b.text for b in page_text.page_blocks("<p>one <b")] == ["one <b"]


def test_headers_that_differ_only_in_case_count_once(spark):
    df = spark.createDataFrame(
        [(1, "http://a.org", at(0), 200, "page"), (2, "http://a.org", at(9), 304, None)],
        "record_id long, url string, fetched_at timestamp, status int, body string")
    df = df.withColumn("headers", F.create_map(F.lit("ETag"), F.lit("old"), F.lit("etag"), F.lit("x"), F.lit("Server"), F.lit("s")))
    row = revisits.resolve_revisits(df).first()
    assert row["outcome"] == "resolved" and row["headers"]["etag"] == "x"
