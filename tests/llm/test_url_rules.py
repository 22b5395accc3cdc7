import os
import re

from cellwright.llm.queries import URL_RULES
from cellwright.llm.url_rules import UrlRule, judge_urls
from tests.conftest import data_root


def judged(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else "allow"


ODD = ["https://www.example.com/en/1?q", "HTTP://EXAMPLE.COM/en/", "https://example.com/english", None, "",
       "no scheme", "a://b.net/es/x#y", "a://net/fr/", "a://xnet/fr/", "a://b.net", "a://b.com?/en/",
       "a://b.com/\nx", "x\ny://c.net/es/", "a://example.com.evil.org/en/", "a://É.com/x", "://", "a://n.net/es/://q.com/"]


def test_verdicts_match_a_plain_reading(spark):
    pages = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pages.parquet")).select("url")
    made_up = spark.createDataFrame([(u,) for u in ODD + ODD[:1]], "url string")
    for table in (pages, made_up):
        rows = judge_urls(table, URL_RULES).select("url", "host", "path", "rule", "verdict").collect()
        assert len(rows) == table.count()
        for url, *rest in map(tuple, rows):
            assert tuple(rest) == judged(url), url


def test_wildcards_clashing_names_and_no_rules(spark):
    table = spark.createDataFrame([("a://x.org/a/77/print", "z"), ("a://x.org/a/77", "z")], "url string, host string")
    rules = [UrlRule("block", "org", "/a/*/print")]
    assert [r.verdict for r in judge_urls(table, rules).orderBy("path").collect()] == ["allow", "block"]
    assert judge_urls(table, []).columns == ["url", "host", "path", "rule", "verdict"]
    assert judge_urls(table, [], default="block").where("verdict = 'block' and rule is null").count() == 2
    assert judge_urls(table.limit(0), rules).count() == 0
