"""Mix sources to target weights by Poisson replication.

A source that should give a share w of the text, but holds a volume v of it, has
the mean repetition rate w * total / v.  Every document draws its number of
copies from a Poisson distribution with its source's rate, by inverting the
distribution function at a number hashed from the document and a seed.  So each
document decides alone, without counters or a second pass, a rerun gives the
same mix, and shares come out right on average.  The copies then get a global
random order from a second hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import stored

BROADCAST_SOURCES = 10_000  # more sources than this are joined by a shuffle
LARGEST_RATE = 500.0  # higher rates are split: a sum of Poisson numbers is one again


def _poisson_steps(rate: Column) -> Column:
    """Values of the distribution function at 0, 1, 2, ... until it is 1 to double precision."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    terms = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps")),
        lambda a, k: F.struct(
            (a["log"] + F.log(rate / k)).alias("log"),
            (a["sum"] + F.exp(a["log"] + F.log(rate / k))).alias("sum"),
            F.concat(a["steps"], F.array(a["sum"] + F.exp(a["log"] + F.log(rate / k)))).alias("steps")),
        lambda a: a["steps"])
    return F.when(rate > 0, terms).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                     passes: float = 1.0) -> DataFrame:
    """source, volume (characters), rate: mean copies of each document of the source.

    ``weights`` maps sources to target shares, which need not add up to one; a
    source without a weight keeps rate ``passes``.  Without ``weights`` a
    source's target is its own share to the power ``flatten``, which lifts small
    sources.  The weighted sources together keep ``passes`` times their volume.
    """
    volumes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.greatest(F.length("text"), F.lit(1)).cast("double")).alias("volume"))
    if weights is None:
        target = F.pow("volume", F.lit(flatten))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        target = F.when(F.col("source").isNotNull(), F.element_at(table, F.coalesce("source", F.lit(""))))
    aimed = volumes.withColumn("target", target)
    sums = aimed.agg(F.sum("target"), F.sum(F.when(F.col("target").isNotNull(), F.col("volume")))).first()
    targets, total = (float(x or 0) for x in sums)
    rate = F.col("target") * (total / targets) / F.col("volume") if targets > 0 else F.lit(None).cast("double")
    return aimed.select("source", "volume", (F.coalesce(rate, F.lit(1.0)) * passes).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                passes: float = 1.0, seed: int = 17) -> DataFrame:
    """The columns of ``docs`` (doc_id, text, source and any others) and ``copy``, in a global random order.

    ``copy`` counts a document's copies from 1; an input column of that name is
    replaced.  Rows with a null source are a source of their own; null and empty
    texts weigh one character; repeated rows draw the same number of copies;
    an empty table stays empty.  See :func:`repetition_rates` for the weights.
    """
    rates = stored(repetition_rates(docs, weights, flatten, passes)
                   .select("source", F.ceil(F.greatest(F.col("rate") / LARGEST_RATE, F.lit(1.0))).alias("draws"), "rate")
                   .select("source", "draws", _poisson_steps(F.col("rate") / F.col("draws")).alias("steps")),
                   "mixture-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # A row travels as one column, so its names cannot clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("row"),
                       F.col("source").cast("string").alias("of"), F.xxhash64("doc_id", "source", "text", F.lit(seed)).alias("key"))

    def drawn(key: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(1), F.col("draws")), lambda i: F.when(i == 1, key).otherwise(F.xxhash64(key, i)))
        chances = F.transform(keys, lambda k: k.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
        return F.aggregate(chances, F.lit(0), lambda n, u: n + F.size(F.filter("steps", lambda step: step <= u)))

    copies = (rows.join(rates, rows["of"].eqNullSafe(rates["source"]), "left")
              .select("row", drawn(F.col("key")).alias("copies"))
              .select("row", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))).alias("copy")))
    order = F.xxhash64("copy", "row.doc_id", F.length("row.text"), F.lit(seed + 1))
    return (copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy"))
