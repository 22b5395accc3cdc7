"""Remove boilerplate lines that many sites share, keeping each line in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import let
from cellwright.llm.tables import WORD_SPACE, boxed, stored, unboxed, whole_text

SKETCH_BITS = 12
LONG = 30  # UTF-8 bytes; unrelated texts share shorter lines by chance ("The end.", a closing brace)


def passages(text: Column) -> Column:
    """Every long line, and every short line with as many neighbours as make it long.

    A passage has the XXH64 of its lines without outer white space (``line``) and their
    places. A short line takes the lines after it and, for a second passage, those
    before it. Blank lines do not count.
    """
    bare = lambda line: F.trim(line, F.lit(WORD_SPACE))
    part = lambda line, places, size: F.struct(line.alias("line"), places.alias("places"), size.alias("size"))

    def joined(lines: Column, join) -> Column:
        return F.aggregate(lines, part(F.lit(""), F.array().cast("array<int>"), F.lit(0)),
                           lambda found, x: F.when(found["size"] >= LONG, found).otherwise(part(
                               join(found["line"], x["line"]), F.concat(found["places"], x["places"]),
                               found["size"] + x["size"])))

    def around(lines: Column, x: Column, i: Column) -> Column:
        # A line has a byte or more, so LONG lines are always enough.
        after = F.slice(lines, i + 1, LONG)
        first = F.greatest(i + 2 - LONG, F.lit(1))
        before = F.reverse(F.slice(lines, first, i + 2 - first))
        return F.when(x["size"] >= LONG, F.array(x)).otherwise(F.array(
            joined(after, lambda text, line: F.concat(text, line, F.lit("\n"))),
            joined(before, lambda text, line: F.concat(line, F.lit("\n"), text))))

    lines = F.filter(F.transform(F.split(whole_text(text), "\n"), lambda line, i: let(
        bare(line), lambda b: part(b, F.array(i), F.octet_length(b)))), lambda x: x["size"] > 0)
    found = let(lines, lambda l: F.flatten(F.transform(l, lambda x, i: around(l, x, i))))
    return F.transform(F.filter(found, lambda p: p["size"] >= LONG),
                       lambda p: F.struct(F.xxhash64(p["line"]).alias("line"), p["places"].alias("places")))


def shared_lines(lines: DataFrame, min_sites: int, margin: float = 0.15) -> DataFrame:
    """Lines of at least ``min_sites`` distinct sites, with the smallest key that has each.

    HyperLogLog sketches of the sites merge by aggregation. Lines whose estimate
    lies within ``margin`` of the limit get an exact distinct count instead.
    """
    spread = stored(lines.groupBy("line").agg(
        F.min("key").alias("keeper"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - margin)), "spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + margin))
    close = spread.where(F.col("sites") <= min_sites * (1 + margin))
    exact = (lines.join(close.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return sure.select("line", "keeper").union(
        close.join(exact, "line", "left_semi").select("line", "keeper"))


def drop_shared_lines(docs: DataFrame, min_sites: int = 3, site: str = "source",
                      text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove cross-site boilerplate; add ``removed_lines``, the number taken from each document.

    A line found on ``min_sites`` distinct sites or more stays only in the document
    with the smallest key, so no line is lost altogether. A short line goes only
    with a longer passage that as many sites share. Blank lines stay. Null sites
    count as no site, null texts stay null, and rows with a null key give a shared
    line up to any document with a key. Repeated rows are treated alike; an empty
    table gives an empty result. An input column ``removed_lines`` is replaced.
    """
    own = F.col("row")
    digest = F.xxhash64(own[text])
    lines = stored(boxed(docs).select(own[key].alias("key"), digest.alias("digest"),
                                      own[site].cast("string").alias("site"),
                                      F.inline(passages(own[text]))), "lines")
    surplus = (lines.join(shared_lines(lines, min_sites), "line").where("not (key <=> keeper)")
               .groupBy("key", "digest").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("surplus")))
    kept = let(F.split(own[text], "\n"), lambda l: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(l) - 1), F.col("surplus")),
        lambda i: F.get(l, i)), "\n"))
    joined = boxed(docs).join(
        surplus, own[key].eqNullSafe(surplus["key"]) & (digest == surplus["digest"]), "left")
    changed = F.when(F.col("surplus").isNull(), own[text]).otherwise(kept)
    result = unboxed(joined, **{text: changed}, removed_lines=F.coalesce(F.size("surplus"), F.lit(0)))
    return result.select(*[c for c in docs.columns if c.lower() != "removed_lines"], "removed_lines")
