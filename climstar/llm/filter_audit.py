"""How the filters of a corpus act together, in every order they could run in.

For a set S of filters let v(S) be the number of documents that at least one of
them removes.  What a filter removes at its place in an order is a difference of
two such values, so the 2^n coalitions answer for all n! orders.  The same game
gives the fair share of each filter: its Hart-Mas-Colell potential P obeys

    P(S) = (v(S) + sum of P(S without i) over i in S) / |S|,   P(empty) = 0,

and the Shapley value of filter i is P(all) - P(all without i).

Spark counts the documents of every part by the set of filters they fail; only
these counts, at most 2^n for a part, enter the game.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import stored

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, repeated text
_REPEATED = 1 << FILTERS.index("E")
_COUNTS = ("n", "good", "toxic")


def _failed(text: Column, words: Column) -> Column:
    """Bit i is set if the text fails the i-th of the filters that look at one text alone."""
    rules = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, n, good, toxic: documents by source and by the set of filters they fail, as bits.

    A null text is empty, a null source an empty part.  Every text but the one
    with the smallest doc_id among identical ones fails the filter of repeated
    texts, in whatever part that one lies; of rows that share the smallest id
    one passes, and rows without an id come last.  A document counts as good or
    toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    judged = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
              .select("doc_id", "part", _failed(F.col("text"), F.col("words")).alias("failed"),
                      F.unhex(F.sha2("text", 256)).alias("text_hash")))
    rows = stored(judged.join(marks, on="doc_id", how="left").fillna(0, ["good", "toxic"]), "filter-failures")

    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"),
                                                  F.sum("toxic").alias("toxic"))

    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", "good", "toxic")
    first = counted(rows.groupBy("text_hash").agg(F.min(row).alias("row")).select("row.*"))
    # All documents count as repeated at first; then the first of each text moves to those that are not.
    repeated = F.col("failed").bitwiseOR(F.lit(_REPEATED)).alias("failed")
    moved = first.select("part", repeated, *[(-F.col(c)).alias(c) for c in _COUNTS])
    return (counted(rows).select("part", repeated, *_COUNTS).unionByName(moved).unionByName(first)
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in _COUNTS]).where("n > 0"))


def coalition_values(counts: np.ndarray) -> np.ndarray:
    """v(S) for every set S of filters, from the number of documents by their set of failed filters (last axis)."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) > 0).astype(np.int64)


def shapley_sums(values: np.ndarray) -> np.ndarray:
    """Per filter, what it removes summed over all orders: n! times its Shapley value, exactly."""
    filters = values.shape[-1].bit_length() - 1
    orders = math.factorial(filters)
    potential = np.zeros_like(values)  # times the number of orders, which keeps it whole
    for coalition in range(1, values.shape[-1]):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        rest = sum(potential[..., coalition ^ m] for m in members)
        potential[..., coalition] = (orders * values[..., coalition] + rest) // len(members)
    everyone = values.shape[-1] - 1
    return np.stack([potential[..., everyone] - potential[..., everyone ^ (1 << i)] for i in range(filters)], -1)


def _report(filters: str):
    orders = list(permutations(range(len(filters))))
    at = np.array(orders).ravel()
    after = np.bitwise_or.accumulate(1 << np.array(orders), axis=1).ravel()
    before, everyone = after ^ (1 << at), (1 << len(filters)) - 1
    names = ["".join(filters[i] for i in order) for order in orders for _ in filters]
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, groups in zip(batch["part"].to_pylist(), batch["groups"].to_pylist()):
                counts = np.zeros((len(_COUNTS), everyone + 1), np.int64)
                for group in groups:
                    counts[:, group["failed"]] = [group[c] for c in _COUNTS]
                values = coalition_values(counts)
                removed = values[:, after] - values[:, before]
                yield pa.RecordBatch.from_pydict({
                    "part": [part] * len(at), "filter_order": names, "step": steps,
                    "kept": counts[0].sum() - values[0, after], "removed": removed[0],
                    "redundant": values[0, 1 << at] - removed[0],
                    "unique_fails": values[0, everyone] - values[0, everyone ^ (1 << at)],
                    "good_lost": removed[1], "toxic_lost": removed[2], "shapley": shapley_sums(values[0])[at]})
    return run


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every part, order of the five filters, and step: what the step's filter does at that place.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    Filters remove texts that A: have under 200 words, B: have fewer distinct
    words than half their words, C: have over 2 % capitals A-Z, D: hold one of
    #$%&*|, E: repeat the text of a smaller doc_id anywhere in the table.

    Counts of documents of the part: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (they fail this filter but went earlier), ``unique_fails`` (they
    fail no other filter), ``good_lost`` and ``toxic_lost`` (removed in the step
    and labelled so), and ``shapley``: removed by this filter, summed over all
    orders.  See ``failed_filters`` for nulls and repeated rows.  Other columns
    are not read; an empty table gives an empty result.
    """
    groups = (failed_filters(docs, labels).groupBy("part")
              .agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("groups")))
    return groups.mapInArrow(_report(FILTERS), "part string, filter_order string, step int, kept long, removed long, "
                                               "redundant long, unique_fails long, good_lost long, toxic_lost long, "
                                               "shapley long")
