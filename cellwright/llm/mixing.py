"""Sample documents so that their tokens meet target shares by source, language and topic."""

from __future__ import annotations

from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import boxed, column, stored, unboxed, whole_text

OTHER = "*"
KEEP = 0.8  # share of all tokens that a sample aims at
MOST_USED = 0.95  # share of its tokens that a tempered target asks of a value at most
FINITE = 1e100  # keeps factors of categories that must be kept whole from overflowing
MOST_LISTED, MOST_CELLS = 1_000, 10_000  # values and combinations raked on the driver; more stay in tables
Targets = dict[str, dict[str, float] | DataFrame]


def topic_of(text: Column, signs: dict[str, list[str]], default: str = "general") -> Column:
    """The first topic of which the text holds a sign, a literal piece of text."""
    found = [F.when(reduce(or_, (F.contains(whole_text(text), F.lit(s)) for s in pieces)), topic)
             for topic, pieces in signs.items()]
    return F.coalesce(*found, F.lit(default))


def token_estimate(text: Column) -> Column:
    """A quarter of the UTF-8 length, rounded up; null text has none."""
    return F.ceil(F.octet_length(whole_text(text)) / 4)


def rake(cells: dict[tuple, float], targets: list[dict[str, float]], keep: float,
         rounds: int = 300, tolerance: float = 1e-9) -> list[dict[str, float]]:
    """Iterative proportional fitting: one factor per category of each dimension.

    The product of a cell's factors, at most 1, is its sampling probability. Raked
    this way, the sample holds ``keep`` of all tokens in the target shares of every
    dimension. A category without enough tokens for its share is kept whole, and
    the others of its dimension make up for it.
    """
    needs = [reachable(target, cells, d, keep) for d, target in enumerate(targets)]
    factors = [dict.fromkeys(t, 1.0) for t in targets]
    for _ in range(rounds):
        change = 0.0
        for d, need in enumerate(needs):
            now = dict.fromkeys(need, 0.0)
            for cell, tokens in cells.items():
                now[cell[d]] += tokens * probability(factors, cell)
            for c, tokens in need.items():
                if now[c] > 0:
                    before = factors[d][c]
                    factors[d][c] = min(FINITE, before * tokens / now[c])
                    change = max(change, abs(factors[d][c] / before - 1))
        if change < tolerance:
            break
    return factors


def reachable(target: dict[str, float], cells: dict[tuple, float], d: int, keep: float) -> dict[str, float]:
    """Tokens to keep of each category: its share, or all it has and more of the others."""
    supply = dict.fromkeys(target, 0.0)
    for cell, tokens in cells.items():
        supply[cell[d]] += tokens
    left, need, open_ = keep * sum(supply.values()), {}, {c for c in target if target[c] > 0}
    while open_:
        scale = left / sum(target[c] for c in open_)
        short = {c for c in open_ if target[c] * scale >= supply[c]}
        need |= {c: supply[c] if short else target[c] * scale for c in short or open_}
        left -= sum(supply[c] for c in short)
        open_ = open_ - short if short else set()
    return dict.fromkeys(target, 0.0) | need


def probability(factors: list[dict[str, float]], cell: tuple) -> float:
    return min(1.0, reduce(mul, (f[c] for f, c in zip(factors, cell))))


def needed(cells: DataFrame, name: str, target: DataFrame, keep: float) -> DataFrame:
    """``reachable`` for tables: the tokens to ``need`` of each category, of ``keep`` in all."""
    supply = stored(cells.groupBy(name).agg(F.sum("tokens").alias("supply")).join(
        target.select(F.col("value").alias(name), "share"), name, "left").fillna(0.0, ["share"]), "supply")
    scale, higher = 0.0, keep / (supply.agg(F.sum("share")).first()[0] or 1.0)
    while higher > scale:
        scale = higher
        short = F.col("supply") <= F.col("share") * scale
        whole, open_ = supply.agg(F.sum(F.when(short, F.col("supply")).otherwise(0.0)),
                                  F.sum(F.when(short, 0.0).otherwise(F.col("share")))).first()
        higher = (keep - whole) / open_ if open_ else scale
    return supply.select(name, F.least("supply", F.col("share") * scale).alias("need"))


def rake_tables(cells: DataFrame, targets: list[DataFrame], keep: float,
                rounds: int = 300, tolerance: float = 1e-9) -> DataFrame:
    """``rake`` for more cells than the driver should hold: adds each cell's ``probability``.

    ``cells`` has a column for each dimension and ``tokens``; targets have ``value`` and ``share``.
    """
    names = cells.columns[:-1]
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    factors = [stored(needed(cells, n, t, total).withColumn(f"{n}_factor", F.lit(1.0)), "factors")
               for n, t in zip(names, targets)]

    def weighed() -> DataFrame:
        joined = reduce(lambda c, f: c.join(f.drop("need", "change"), f.columns[0]), factors, cells)
        return joined.select(*names, "tokens", F.least(F.lit(1.0), reduce(
            mul, (F.col(f"{n}_factor") for n in names), F.lit(1.0))).alias("probability"))

    for _ in range(rounds):
        change = 0.0
        for d, name in enumerate(names):
            now = weighed().groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability")).alias("now"))
            before, some = F.col(f"{name}_factor"), F.col("now") > 0
            after = F.when(some, F.least(F.lit(FINITE), before * F.col("need") / F.col("now"))).otherwise(before)
            factors[d] = stored(factors[d].join(now, name).select(
                name, "need", after.alias(f"{name}_factor"),
                F.when(some, F.abs(after / before - 1)).otherwise(0.0).alias("change")), "factors")
            change = max(change, factors[d].agg(F.max("change")).first()[0] or 0.0)
        if change < tolerance:
            break
    return weighed()


def tempered_targets(docs: DataFrame, columns: list[str], exponent: float = 0.7, tokens: str = "tokens",
                     keep: float | None = None) -> Targets:
    """Shares proportional to a power of the present ones, so that large values give way to small ones.

    With ``keep``, each column goes only as far from its present shares towards these as a
    sample of that part of all tokens can follow: no value then needs more than nearly all
    of its tokens. Every value has a share of its own, null as ``*``. More than
    ``MOST_LISTED`` values stay in a table of ``value`` and ``share``.
    """
    targets = {}
    for name in columns:
        sums = docs.groupBy(F.coalesce(column(name).cast("string"), F.lit(OTHER)).alias("value")).agg(
            F.sum(column(tokens)).cast("double").alias("tokens")).where("tokens > 0")
        power = F.pow("tokens", F.lit(exponent))
        total, powers = sums.agg(F.sum("tokens"), F.sum(power)).first()
        present, gain = F.col("tokens") / F.lit(total), power / F.lit(powers) - F.col("tokens") / F.lit(total)
        way = 1.0
        if keep:
            spare = max(0.0, MOST_USED / keep - 1)  # by how much a share can grow, as a part of itself
            way = min(1.0, sums.agg(F.min(F.when(gain > 0, present * spare / gain))).first()[0] or 0.0)
        shares = sums.select("value", (present + F.lit(way) * gain).alias("share"))
        few = shares.limit(MOST_LISTED + 1).collect()
        targets[name] = dict(map(tuple, few)) if len(few) <= MOST_LISTED else shares
    return targets


def mix_documents(docs: DataFrame, targets: Targets, keep: float = KEEP, tokens: str = "tokens",
                  key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Sample rows so that expected token shares meet ``targets``; adds ``probability``.

    ``targets`` maps a column to shares by value; ``*`` stands for all other values
    and null, and takes what the listed shares leave. A table of ``value`` and
    ``share`` serves for many values and lists all of them. Token sums by combination
    of listed values are raked to all shares at once, in tables when they are many.
    The sample aims at ``keep`` of all tokens; values too rare for their share are
    kept whole.

    Each row draws by a hash of its key and columns, so reruns agree; identical
    rows share their draw. Null or zero tokens weigh nothing but are sampled like
    the rest of their combination. An empty table gives an empty result. An input
    column ``probability`` is replaced.
    """
    shares = [t if isinstance(t, DataFrame) else {**t, OTHER: t.get(OTHER, max(0.0, 1 - sum(t.values())))}
              for t in targets.values()]
    own = F.col("row")
    groups = [F.coalesce(own[name].cast("string"), F.lit(OTHER)) if isinstance(share, DataFrame) else
              F.when(own[name].isin([c for c in share if c != OTHER]), own[name]).otherwise(OTHER)
              for name, share in zip(targets, shares)]
    names = [f"group{i}" for i in range(len(groups))]
    rows = boxed(docs).select("row", *[g.alias(n) for g, n in zip(groups, names)])
    sums = stored(rows.groupBy(*names).agg(
        F.coalesce(F.sum(own[tokens]), F.lit(0)).cast("double").alias("tokens")), "cells")
    if any(isinstance(s, DataFrame) for s in shares) or sums.count() > MOST_CELLS:
        tables = [s if isinstance(s, DataFrame) else docs.sparkSession.createDataFrame(
            [(c, float(x)) for c, x in s.items()], "value string, share double") for s in shares]
        chances = rake_tables(sums, tables, keep).drop("tokens")
        rows, chance = rows.join(chances, names), F.col("probability")
    else:
        cells = {tuple(r[:-1]): r[-1] for r in sums.collect() if r[-1]}
        factors = rake(cells, shares, keep)
        chance = F.least(F.lit(1.0), reduce(mul, (
            F.element_at(F.create_map(*[F.lit(x) for pair in f.items() for x in pair]), F.col(n))
            for f, n in zip(factors, names))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), own[key], own), 11) / F.lit(float(1 << 53))
    return unboxed(rows.where(draw < chance), probability=chance)
