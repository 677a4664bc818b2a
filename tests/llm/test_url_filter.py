"""Rules looked up in the cascade against trying every rule on every URL."""

import random
import re

import pytest

from tidelake.llm import url_filter as urls


def tried(url: str | None, rules) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict by comparing with each rule."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for action, rule in rules:
        own, folder = rule.split("/", 1)
        if (host == own or host.endswith(f".{own}")) and path.startswith(f"/{folder}"):
            fits.append((len(rule), len(own), rule, action))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


ODD = [
    None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/", "http://example.com/en", "http://example.com/en/x?y=/#z",
    "http://example.com?u=http://net/es/", "http://a.net#/es/", "x://y://net/es/", "http://net/es/\nx", "http://...net/es/", "http://ÄÖ.net/fr/é/",
    "http://notexample.com/en/", "http://www.example.com//en/", "http://" + "a." * 3000 + "com/" + "b/" * 3000,
]


@pytest.mark.parametrize("listed_at_once", [urls.LISTED, 60])
def test_verdicts_equal_trying_every_rule(spark, monkeypatch, listed_at_once):
    monkeypatch.setattr(urls, "LISTED", listed_at_once)
    draw = random.Random(9)
    pages = ODD + [f"http://{'.'.join(draw.choices(['a', 'b', 'Com', 'net', 'x1'], k=draw.randint(1, 5)))}/{'/'.join(draw.choices(['en', 'fr', 'q'], k=draw.randint(0, 4)))}"
                   for _ in range(3000)]
    listed = {f"{'.'.join(draw.choices(['a', 'b', 'com', 'net', 'x1'], k=draw.randint(1, 3)))}/{''.join(f'{x}/' for x in draw.choices(['en', 'fr', 'q'], k=draw.randint(0, 2)))}"
              for _ in range(150)}
    rules = [*urls.RULES, *((draw.choice(["allow", "block"]), rule) for rule in sorted(listed - {rule for _, rule in urls.RULES}))]
    table = spark.createDataFrame([(i, url, "old") for i, url in enumerate(pages)], "page_id long, url string, host string")
    found = urls.judge_urls(table, spark.createDataFrame(rules, "action string, rule string")).collect()
    assert len(found) == len(pages)
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == tried(pages[row.page_id], rules)


def test_cascade_is_exact_for_the_universe(spark):
    universe = spark.range(50_000).selectExpr("concat('key', id) as key")
    cascade = urls.build_cascade(universe.where("hash(key) % 40 = 0"), universe)
    assert len(cascade.filters) > 2
    assert universe.where(cascade.holds(universe["key"]) != (urls.F.expr("hash(key) % 40 = 0"))).count() == 0


def test_empty_tables_and_wrong_rules(spark):
    pages = spark.createDataFrame([(1, "http://com/")], "page_id long, url string")
    none = spark.createDataFrame([], "action string, rule string")
    assert [(row.rule, row.verdict) for row in urls.judge_urls(pages, none).collect()] == [(None, "allow")]
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame(urls.RULES, none.schema)).count() == 0
    with pytest.raises(ValueError):
        urls.judge_urls(pages, spark.createDataFrame([("block", "net/es")], none.schema))


def test_every_page_of_a_table(spark, small_root):
    pages = {row.page_id: row.url for row in spark.read.parquet(f"{small_root}/pages.parquet").collect()}
    found = urls.judged_pages(spark, small_root).collect()
    assert len(found) == len(pages)
    assert all((row.host, row.path, row.rule, row.verdict) == tried(pages[row.page_id], urls.RULES) for row in found)
