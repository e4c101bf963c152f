"""Rules for addresses against a plain loop, and decisions that redirects carry on."""

from encore.llm import web_addresses

RULES = "host string, path string, verdict string"


def judged(url):
    """Host, path and the longest fitting rule."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in web_addresses.RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return host, path, max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_the_longest_rule_decides(spark):
    urls = [None, "", "example.com/en/1", "http://", "http://example.com", "https://Example.COM/en/1?x=/fr/", "http://www.example.com/en/1#a",
            "http://a.www.example.com/en/", "http://notexample.com/en/1", "x://y.net/es/z://a.com/", "http://É.net/fr/", "http://net/fr/1",
            "http://u.net/FR/1", "http://a.org?b=http://c.com/", "http://..net/es/\n2", "a\nb://c.com/en/", "http://" + "a." * 5000 + "net/fr/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls[:3])], "page_id int, url string, verdict string")
    rows = web_addresses.judge(pages, spark.createDataFrame(web_addresses.RULES, RULES)).orderBy("page_id").collect()
    assert len(rows) == len(urls) + 3
    for r in rows:
        host, path, rule = judged(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0] + rule[1])
        assert r.verdict == (rule[2] if rule else "allow")


def test_blocks_reach_all_names_of_a_page_but_not_allowed_addresses(spark):
    def page(head):
        return f"<html><head>{head}</head><body><a href='http://bad.org/'>no redirect</a></body></html>"

    pages = [
        (1, "http://bad.org/x", None),
        (2, "https://m.bad.org/x/?utm_source=feed#top", None),  # another name of 1
        (3, "http://a.org/1", page('<LINK data-x="1" href="//b.org/2?a=1&amp;b=2" rel=canonical>')),
        (4, "http://b.org/2?a=1&b=2", page("<meta http-equiv='refresh' content='0; url=http://c.org/3'>")),
        (5, "http://c.org/3", page("<link rel='canonical' href='/x/../4'><link rel='stylesheet' href='/bad'>")),
        (6, "http://c.org/x/../4", page("<link rel='canonical' href='http://www.bad.org/gone'>")),  # a blocked address that is no page
        (7, "http://good.org/5", page("<link rel='canonical' href='http://a.org/1'>")),
        (8, "http://d.org/6/7", page("<link rel='canonical' href='8'>")),
        (9, "http://d.org/6/8", None),
        (10, None, page("<link rel='canonical' href='http://bad.org/x'>")),
        (11, "http://b.org/2?a=1", None),  # another page than 4
    ]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    rules = spark.createDataFrame([("bad.org", "", "block"), ("good.org", "/5", "allow")], RULES)
    rows = web_addresses.judge(table, rules, web_addresses.declared_links(table)).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 2, 3, 4, 5, 6} and len(rows) == len(pages)
    links = {(r.url, r.target) for r in web_addresses.declared_links(table).collect()}
    assert ("http://d.org/6/7", "http://d.org/6/8") in links and len(links) == 7


def test_no_pages_and_no_rules(spark):
    pages, rules = spark.createDataFrame([("http://a.com/",)], "url string"), spark.createDataFrame(web_addresses.RULES, RULES)
    assert web_addresses.judge(pages.limit(0), rules).collect() == []
    assert [r.verdict for r in web_addresses.judge(pages, rules.limit(0)).collect()] == ["allow"]
