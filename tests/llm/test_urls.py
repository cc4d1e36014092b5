"""URL parts, rules and the learned verdict on made-up URLs."""

from strata.llm.urls import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_parts_and_longest_rule(spark):
    cases = {
        "http://A.Example.COM/en/1?x=1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "ftp://b.net/es/://c": ("b.net", "/es/://c", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, None),
        "http://b.com?q=/en/": ("b.com", "", None, None),
        "b.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict or verdict is None and rows[i]["verdict"] in ("allow", "block")


def test_learned_verdict_follows_the_look_of_urls(spark):
    pages = spark.range(1200).selectExpr(
        "id AS page_id",
        "CASE id % 4 WHEN 0 THEN concat('http://site', id, '.com/about') WHEN 1 THEN concat('http://x.net/es/', id, '8823/771/3?a=1&b=2&c=', id)"
        " WHEN 2 THEN concat('http://site', id, '.org/about') ELSE concat('http://x.org/es/', id, '8823/771/3?a=1&b=2&c=', id) END AS url",
    )
    rows = [r for r in judge_urls(pages, RULES).collect() if r["rule"] is None]
    right = sum(r["verdict"] == ("allow" if r["page_id"] % 4 == 2 else "block") for r in rows)
    assert len(rows) == 600 and right > 570


def test_one_verdict_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://a.org/x")], "page_id long, url string")
    assert {r["verdict"] for r in judge_urls(pages, RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0
