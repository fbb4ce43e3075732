"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.session import new_run_dir

WORD_GAP = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives the planner the real
    size of the table, so that it broadcasts small ones and no others.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it,
    inside lambdas too (where Spark would compute it again for every element)."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column], zero: Column,
            chunk: int = 64) -> Column:
    """Running totals of an array under an associative ``combine``.

    Works in chunks, because appending to one long array copies it each time.
    """
    def scan(items: Column, first: Column) -> Column:
        return F.aggregate(items, F.array(first),
                           lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))))

    def joined(within: Column) -> Column:
        before = scan(F.transform(within, lambda w: F.element_at(w, -1)), zero)
        return bound(before, lambda b: F.flatten(F.transform(
            within, lambda w, i: F.transform(F.slice(w, 2, chunk), lambda x: combine(F.get(b, i), x)))))

    return bound(values, lambda v: bound(
        F.transform(F.sequence(F.lit(0), F.size(v), F.lit(chunk)), lambda i: scan(F.slice(v, i + 1, chunk), zero)),
        joined))
