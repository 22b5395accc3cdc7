"""Quality rules kept as a ledger of failure bits, judged by versioned policies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import let
from cellwright.llm.tables import WORD_SPACE, boxed, unboxed, whole_text, words

# Every rule by name: true when a document fails it. Its place in the list is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "upper_case": "2 * n_upper > word_chars",
    "few_letters": "10 * n_letters < 6 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of what a document may not fail."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STRICT = Policy("strict-1", tuple(RULES))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text."""
    window = lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))
    last = F.size(tokens) - 3

    def covered(hashes: Column) -> Column:
        # Sorting (hash, place) puts equal windows side by side; the repeated ones
        # then cover up to three words each, fewer where the next begins sooner.
        pairs = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(F.transform(p, lambda x, i: F.struct(
                x["at"].alias("at"),
                (F.get(p, i - 1)["hash"].eqNullSafe(x["hash"])
                 | F.get(p, i + 1)["hash"].eqNullSafe(x["hash"])).alias("again"))),
                lambda x: x["again"]), lambda x: x["at"])))
        return let(places, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(last < 1, 0).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measurements(text: Column) -> Column:
    """All counts that the rules read, as one struct; null text has none of anything."""
    def measure(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: F.trim(x, F.lit(WORD_SPACE)) != "")
        count = lambda pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))
        return let(words(t), lambda w: let(lines, lambda l: F.struct(*[
            value.cast("long").alias(name) for name, value in {
                "n_words": F.size(w), "word_chars": F.length(F.translate(t, WORD_SPACE, "")),
                "n_symbols": F.length(t) - F.length(F.translate(t, "#*$%&|<>", "")),
                "n_lines": F.size(l), "n_dup_lines": F.size(l) - F.size(F.array_distinct(l)),
                "n_repeat_words": repeated_words(w), "n_upper": count(r"\p{Lu}+"),
                "n_letters": count(r"[\p{L}\p{M}]+")}.items()])))
    return let(whole_text(text), measure)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every document and ``failures``, one bit for each failed rule.

    Every rule runs once; policies and ablations read the bits. Null and empty
    texts measure zero and fail ``few_words``. Repeated rows are judged alike, an
    empty table gives an empty ledger, and input columns named like an output are
    replaced.
    """
    measured = boxed(docs).withColumn("found", measurements(F.col("row")[text])).select(
        "row", "found.*")
    names = measured.columns[1:]
    bits = sum((F.when(F.expr(rule), 1 << bit).otherwise(0)
                for bit, rule in enumerate(RULES.values())), F.lit(0))
    return unboxed(measured, **{n: F.col(n) for n in names}, failures=bits)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def rule_ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, at most one row for each combination.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    masks = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask).alias("bit"))
                                for r in policy.rules]))
    hit = F.col("r.bit").bitwiseAND(F.col("failed")) != 0
    return masks.select("*", rules.alias("r")).groupBy(
        F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"))
