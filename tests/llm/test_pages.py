"""Page operators on small invented rows."""

import hashlib

from txlake.llm import url_filter, warc
from txlake.session import scratch_dir


def test_archives_round_trip_with_revisits_and_chunks(spark):
    page = "<p>é</p>" * 40
    rows = [(5, "http://a.example/1", page), (2, None, page), (9, "b\r\nc", page), (3, "u", "short"), (4, "u", "short"), (7, "u", None), (None, "n", page),
            (8, "u", "z" * 5000), (5, "http://a.example/1", page)]
    written = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir(spark, "warc"))
    assert written.agg({"records": "sum"}).first()[0] == len(rows)
    chunks = warc.read_archives(written, chunk_bytes=2000).collect()
    last = {(r["page_id"], r["record_type"]): r for r in chunks if r["last"]}
    digest = hashlib.sha256(page.encode()).hexdigest()
    assert {k: r["refers_to"] for k, r in last.items() if r["digest"] == digest} == {
        (2, "response"): None, (5, "revisit"): 2, (9, "revisit"): 2, (None, "response"): None}
    assert all(r["payload_bytes"] == len(page.encode()) for r in last.values() if r["digest"] == digest)
    assert {k[0] for k in last if k[1] == "response"} == {None, 2, 3, 4, 7, 8}
    long = sorted((r["chunk"], r["start"], bytes(r["data"])) for r in chunks if r["page_id"] == 8)
    assert [c[:2] for c in long] == [(0, 0), (1, 2000), (2, 4000)] and b"".join(c[2] for c in long) == b"z" * 5000
    assert last[8, "response"]["digest"] == hashlib.sha256(b"z" * 5000).hexdigest()


def test_rules_come_before_the_classifier(spark):
    urls = {1: "https://WWW.Example.com/en/1?q#f", 2: "http://example.com/en/1", 3: "http://m.example.com/de/", 4: "http://x.net/es/a", 5: None,
            6: "no scheme", 7: "http://poker-win-casino.example.org/en/1", 8: "http://old-museum.example.org/en/1", 9: "http://a.com"}
    weights = url_filter.train(spark.createDataFrame(url_filter.labelled_urls(), "url string, blocked int"))
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, weights).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("example.com", "/en/1", "example.com/en/", "block"),
        3: ("m.example.com", "/de/", "com/", "allow"), 4: ("x.net", "/es/a", "net/es/", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("poker-win-casino.example.org", "/en/1", None, "block"),
        8: ("old-museum.example.org", "/en/1", None, "allow"), 9: ("a.com", "", None, "allow")}
    paths = {1: "/casino/poker-win/free-bets", 2: "/library/book", 3: "/index.html", 4: "/health/cheap-pills-online", 5: "/health/advice"}
    judged = url_filter.judge(spark.createDataFrame([(n, f"http://neutral.example.org{p}") for n, p in paths.items()], "page_id long, url string"), weights)
    assert {r["page_id"] for r in judged.collect() if r["verdict"] == "block"} == {1, 4}
    assert url_filter.judge(pages.limit(0), weights).count() == 0
