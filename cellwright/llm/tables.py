"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import let
from cellwright.session import fresh_work_dir

# Word separators: space and U+0009 to U+000D. Every other character is part of a word.
WORD_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def column(name: str) -> Column:
    """A column by its exact name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def boxed(table: DataFrame) -> DataFrame:
    """The table as one struct column ``row``, so that helper columns cannot clash with its own."""
    return table.select(F.struct(*[column(c).alias(c) for c in table.columns]).alias("row"))


def unboxed(table: DataFrame, **outputs: Column) -> DataFrame:
    """The boxed columns followed by ``outputs``; an output replaces an input column of its name."""
    taken = {name.lower() for name in outputs}
    own = [F.col("row")[c].alias(c) for c in table.schema["row"].dataType.names
           if c.lower() not in taken]
    return table.select(*own, *[value.alias(name) for name, value in outputs.items()])


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared work folder and read it back.

    This cuts the lineage: work that several steps read runs once, and a lost
    executor costs no more than a reread.
    """
    path = fresh_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def whole_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return let(F.trim(whole_text(text), F.lit(WORD_SPACE)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)
