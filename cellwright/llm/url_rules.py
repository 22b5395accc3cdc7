"""Judge URLs by host and path rules, running each rule only where its rarest token occurs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import ascii_lower, boxed, unboxed, whole_text

BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``; ``*`` is any run of characters."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        literal = [re.escape(part) for part in self.text.split("*")]
        return r"^(?:[^/]*\.)?" + r"[\s\S]*".join(literal)

    @property
    def tokens(self) -> list[str]:
        """Whole host labels and path segments that every fitting URL must have."""
        labels = ["." + x for x in self.host.split(".") if "*" not in x]
        segments = ["/" + x for x in self.path.split("/")[:-1] if x and "*" not in x]
        return [*labels, *segments, ""]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return ascii_lower(F.regexp_extract(whole_text(url), r"^[\s\S]*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(whole_text(url), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides; equal lengths go to the later text. A page
    that no rule fits (null and malformed URLs too) has a null rule and the
    default verdict. Each rule is indexed by the one of its tokens that the
    fewest URLs have; a URL's tokens fetch candidate rules, and only those run
    their pattern. Equal URLs are judged once. Input columns named like an output
    are replaced.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(url).alias("url"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path"))
    segments = F.split("path", "/")
    tokens = F.array_distinct(F.concat(
        F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("."), x)),
        F.transform(F.slice(segments, 1, F.size(segments) - 1), lambda x: F.concat(F.lit("/"), x)),
        F.array(F.lit(""))))
    found = urls.where(F.col("url").isNotNull()).select(
        "url", F.concat("host", "path").alias("place"), F.explode(tokens).alias("token"))

    def small(rows: list[tuple], schema: str) -> DataFrame:
        table = spark.createDataFrame(rows, schema)
        return F.broadcast(table) if len(rows) <= BROADCAST_RULES else table

    named = sorted({t for rule in rules for t in rule.tokens if t})
    counts = dict(found.join(small([(t,) for t in named], "token string"), "token")
                  .groupBy("token").count().collect()) if named else {}
    rarest = [min((t for t in rule.tokens if t), key=lambda t: (counts.get(t, 0), t), default="")
              for rule in rules]
    index = small([(t, r.pattern, len(r.text), r.text, r.verdict) for t, r in zip(rarest, rules)],
                  "token string, pattern string, length int, rule string, verdict string")
    best = (found.join(index, "token").where(F.rlike("place", F.col("pattern")))
            .groupBy("url").agg(F.max(F.struct("length", "rule", "verdict")).alias("best")))
    own = F.col("row")
    judged = boxed(pages).join(best, own[url] == best["url"], "left")
    return unboxed(judged, host=url_host(own[url]), path=url_path(own[url]),
                   rule=F.col("best.rule"),
                   verdict=F.coalesce(F.col("best.verdict"), F.lit(default)))
