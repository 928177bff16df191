"""Quality rules whose cutoffs carry a proven limit on false rejections.

Every document gets a few counts over its whole text.  Each rule rejects
documents whose share lies above a cutoff.  Cutoffs come from labelled
documents: for a stratum (a language), a rule and a candidate cutoff, the number
of good documents that would be rejected is held against the exact binomial
tail.  A cutoff may be used only when the chance of seeing so few rejections
under a true false-rejection rate of ``max_false_rejection / rules`` is below
``error / tests``, with every (stratum, rule, cutoff) counted as a test.  So with
probability 1 - error no stratum loses more than ``max_false_rejection`` of its
good documents to all rules together.  Of the allowed cutoffs the one that
catches most bad documents is taken, the most lenient on ties; a rule that
catches none, or a stratum with too few labels to prove anything, rejects
nothing.

All of it is DataFrame expressions; only counts leave the text scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climstar.llm.tables import stored

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_SHARES = [0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Rule name: the share it looks at, and its candidate cutoffs from strict to lenient.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / word_chars", _SHARES),
    "repeated_lines": ("n_dup_lines / n_lines", _SHARES),
    "repeated_words": ("n_repeat_words / n_words", _SHARES),
    "word_length": ("word_chars / n_words", [8.0, 9.0, 10.0, 12.0, 14.0, 16.0, 20.0, 25.0, 30.0, 40.0, 60.0, 100.0]),
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words lying in a 3-word window that occurs at least twice in ``words`` (64-bit hashes compare windows)."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = _bound(ordered, lambda s: F.transform(
            F.filter(s, lambda x, i: (F.get(s, i + 1)["h"] == x["h"]) | (
                F.when(i > 0, F.get(s, i - 1)["h"]) == x["h"])), lambda x: x["at"]))
        return F.aggregate(
            F.array_sort(starts), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
            lambda a: a["n"])

    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_counts(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """doc_id, stratum, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of whole texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    group = F.col(stratum).cast("string") if stratum else F.lit(None).cast("string")
    trimmed = F.btrim(text, F.lit(_SPACE))
    # Rows keep their arrays in a column of their own, so no count splits the text again.
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), group.alias("stratum"), text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"))
    length = F.length("text")
    return split.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", _SPACE, "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _share(rule: str) -> Column:
    top, bottom = RULES[rule][0].split(" / ")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))


def _exceeded(value: Column, cutoffs: list[float]) -> Column:
    """How many of the ascending ``cutoffs`` lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: value > cutoff))


def log_binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Natural log of P(X <= k) for X ~ Binomial(n, rate), summed exactly in log space; 0 where k >= n * rate.

    Counts at or above the mean can never prove a lower rate, so their tail is not summed.
    """
    odds = F.log(F.lit(rate / (1 - rate)))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((n - j + 1) / j) + odds
        high = F.greatest(term, a["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(term, a["sum"]) - high))).alias("sum"))

    first = n * F.log1p(F.lit(-rate))
    tail = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>")),
                       F.struct(first.alias("term"), first.alias("sum")), add, lambda a: a["sum"])
    return F.when(k < n * rate, tail).otherwise(F.lit(0.0))


def certified_cutoffs(counts: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                      error: float = 0.05) -> DataFrame:
    """stratum and one column per rule with its proven cutoff (null: the rule rejects nothing there).

    ``labels`` has doc_id and quality (1 good, 0 bad, null ignored); repeated
    ids count once, as good if any of their rows says so.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    passed = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), _exceeded(_share(rule), cuts).alias("above"))
        for rule, (_, cuts) in RULES.items()])).alias("r")
    # One row per stratum, rule and number of cutoffs exceeded: a few hundred rows whatever the input.
    tallies = (counts.join(known, on="doc_id").select("stratum", "quality", passed)
               .groupBy("stratum", "r.rule", "r.above")
               .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
                    F.sum((F.col("quality") != 1).cast("long")).alias("bad")))
    grid = F.create_map(*[x for rule, (_, cuts) in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, cuts)))])
    of_rule = Window.partitionBy("stratum", "rule")
    over = F.col("above") > F.col("at")
    tested = (tallies.select("*", F.posexplode(grid[F.col("rule")]).alias("at", "cutoff"))
              .groupBy("stratum", "rule", "cutoff")
              .agg(F.sum("good").alias("n"), F.sum(F.when(over, F.col("good")).otherwise(0)).alias("lost"),
                   F.sum(F.when(over, F.col("bad")).otherwise(0)).alias("caught"))
              .withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))))
    rate = max_false_rejection / len(RULES)
    proven = tested.where((F.col("caught") > 0) & (
        log_binomial_tail(F.col("lost"), F.col("n"), rate) <= F.log(F.lit(error) / F.col("tests"))))
    best = (proven.withColumn("place", F.row_number().over(of_rule.orderBy(F.desc("caught"), F.desc("cutoff"))))
            .where("place = 1"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str | None = "lang", min_words: int = 50,
                  max_repeat_percent: int = 50, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (columns doc_id, text and the stratum).

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, failed_rules.  ``base_failed``: fewer than ``min_words``
    words, or more than ``max_repeat_percent`` percent of them in repeated 3-word
    windows.  ``kept`` is false for those and for rows above a proven cutoff.
    Null texts count as empty; rows with a null stratum form a stratum of their
    own; rows without a doc_id are judged but never used as labelled examples;
    repeated rows each keep their row.
    """
    counts = stored(text_counts(docs, stratum), "quality-counts")
    cutoffs = certified_cutoffs(counts, labels, max_false_rejection, error).withColumnRenamed("stratum", "of")
    joined = counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    failed = F.filter(F.array(*[F.when(_share(rule) > F.col(rule), F.lit(rule)) for rule in RULES]),
                      lambda r: r.isNotNull())
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return (joined.withColumn("failed_rules", failed).withColumn("base_failed", base)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))
