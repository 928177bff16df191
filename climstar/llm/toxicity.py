"""Toxic passages by maximum-scoring segments of token log-odds.

A word scores the log of its odds in toxic against clean documents.  A Dirichlet
prior drawn from all documents keeps rare words near zero, and a fixed
cost per word makes clean text drift downwards.  One pass over a document finds
all its maximal segments: the passages whose words add up to more than any way
of shortening or extending them.

How high a segment would rise in clean text by chance follows an extreme-value
distribution.  Its decay rate solves E[exp(rate * score)] = 1 over clean words,
so a segment of score s in n words has about n * exp(-rate * s) equals in clean
text.  A logistic curve over that significance, fitted on the labelled
documents, gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import sample_per_label, stored

_WORD = re.compile(r"[^\W\d_]+")
_SQL_WORDS = r"[^\p{L}]+"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in order; linear in the number of scores.

    Only positive scores are visited: the rest enters through running sums.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    links: list[int] = []  # nearest earlier segment that starts lower, for each segment
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, before[at], before[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = links[j]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high))
                links.append(j)
                break
            start, low = found[j][0], found[j][2]
            del found[j:], links[j:]
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass
class ToxicityModel:
    words: dict[str, float] = field(default_factory=dict)
    drift: float = -0.3  # score of every word without a telling log-odds
    rate: float = 1.0  # decay of chance segments in clean text
    intercept: float = -2.0
    slope: float = 1.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and (start, end, significance) of each segment; significance is -ln of its chance count."""
        words = _WORD.findall(text.lower())
        get, drift = self.words.get, self.drift
        scores = np.array([get(w, drift) for w in words])
        if not len(words) or scores.max() <= 0:
            return len(words), []
        return len(words), [(a, b, self.rate * s - math.log(len(words))) for a, b, s in maximal_segments(scores)]

    def evidence(self, text: str) -> tuple[float, int, list[tuple[int, int, float]]]:
        """How surprising the best segment is: -ln P(clean text has one as good), from 0."""
        count, segments = self.passages(text)
        best = max((s for _, _, s in segments), default=-math.inf)
        # P = 1 - exp(-exp(-best)); for large ``best`` that is exp(-best).
        value = max(0.0, best if best > 30 else -math.log(-math.expm1(-math.exp(-best))) if best > -30 else 0.0)
        return min(value, 50.0), count, segments

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * evidence))))


def _decay_rate(shares: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum(shares * exp(rate * scores)) = 1, by halving."""
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(np.minimum(middle * scores, 600))).sum() < 1 else (low, middle)
    return low


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope by Newton steps, both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    design, w = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2),
                               design.T @ (weight * (p - y)) + penalty * w)
        w -= np.clip(step, -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 4000, vocabulary: int = 20_000,
                         prior_words: float = 500.0, telling: float = 3.0, drift: float = -0.3) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 1, 0 or null).

    About ``per_label`` documents of each label are used; the prior counts the
    words of all of ``docs``, labelled or not, so pass only those that may be
    learned from.  Words are counted once per document.  The ``vocabulary`` words
    with the largest log-odds of at least ``telling`` standard errors are kept.  A document labelled both ways
    counts as toxic.  Without examples of both labels every text scores low.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic"))
    # About 2 * per_label ids, so they go to the texts and no text moves to find its label.
    chosen = F.broadcast(stored(sample_per_label(known, "toxic", per_label, seed=9), "toxicity-ids"))
    texts = stored(docs.where("text is not null").select("doc_id", "text").join(chosen, on="doc_id")
                   .select("text", "toxic"), "toxicity-sample")
    distinct_words = F.explode(F.array_distinct(F.split(F.lower("text"), _SQL_WORDS))).alias("word")
    words = texts.select("toxic", distinct_words)
    counts = stored(words.where("word <> ''").groupBy("word").agg(
        F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean")),
        "toxicity-words")
    totals = counts.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).first()
    if not totals.t or not totals.c:
        return ToxicityModel(drift=drift)
    mix = stored(docs.where("text is not null").select(distinct_words).where("word <> ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("documents")), "toxicity-prior")
    counts = stored(counts.join(mix, on="word"), "toxicity-counts")
    # Half a count for every word, and the mix of all documents on top.
    prior = 0.5 + F.lit(prior_words) * F.col("documents") / mix.agg(F.sum("documents")).first()[0]
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = (F.log(toxic / (totals.t + prior_words - toxic)) - F.log(clean / (totals.c + prior_words - clean)))
    scored = counts.select("word", odds.alias("odds"), F.sqrt(1 / toxic + 1 / clean).alias("error"),
                           (clean / (totals.c + prior_words)).alias("share"))
    kept = (scored.where(F.abs("odds") >= telling * F.col("error"))
            .orderBy(F.desc(F.abs("odds") / F.col("error")), "word").limit(vocabulary).collect())
    model = ToxicityModel({r.word: r.odds + drift for r in kept}, drift)
    shares = np.array([r.share for r in kept])
    model.rate = _decay_rate(np.append(shares, max(0.0, 1 - shares.sum())),
                             np.array([*model.words.values(), drift]))
    examples = [(model.evidence(r.text)[0], r.toxic) for r in texts.toLocalIterator()]
    model.intercept, model.slope = _fit_logistic(*np.array(examples, float).T)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, significant: float = 3.0) -> DataFrame:
    """doc_id, score, predicted, passages of every row of ``docs``, from the whole text alone.

    ``predicted`` is 1 from score 0.5 on.  ``passages`` lists first and last word
    (end exclusive) and significance of every passage that clean text of this
    length would hold less than exp(-``significant``) times.  Null and empty
    texts have no evidence and get the lowest score; repeated rows and rows
    without a doc_id keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("significance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                evidence, _, segments = known.evidence(text.as_py() or "")
                scores.append(known.probability(evidence))
                passages.append([{"start": a, "end": b, "significance": s} for a, b, s in segments if s >= significant])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(passages, pa.list_(passage))], ["doc_id", "score", "predicted", "passages"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int, passages array<struct<start:int,end:int,significance:double>>")
