"""Language identification with a blended-spectrum string kernel.

Two texts are as alike as the share of character n-grams (lengths 1 to 4) that
occur in both: presence counts, not frequency, so long and repetitive texts do
not drown the rest.  A few landmark texts stand for the kernel's space
(Nystroem's method) and one ridge regression per language, fitted in that space,
tells it from the others.  Because the kernel is an inner product of presence
vectors, landmarks and regression fold into one weight per n-gram and language,
and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import sample_per_label

SLOTS = 1 << 16  # n-grams are hashed into this many presence bits
UNKNOWN = "und"
_ROWS = 64


def has_letter(text: str) -> bool:
    """Whether any character is a letter; digits of any kind, such as fractions, are none."""
    return any(map(str.isalpha, text))


def gram_presence(text: str, longest: int = 4) -> np.ndarray:
    """Which hashed n-grams of length 1 to ``longest`` occur in the whole lower-cased text."""
    seen = np.zeros(SLOTS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(1, min(longest, len(codes)) + 1):
        hashes = (hashes[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        seen[hashes >> np.uint64(48)] = True
    return seen


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram slot, one column per language

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text: how strongly each language's regression claims it, about 0 to 1."""
        presence = np.stack([gram_presence(t) for t in texts]).astype(np.float32)
        return presence @ self.weights / np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1))


def fit_kernel_ridge(texts: list[str], languages: list[str], landmarks: int = 200, ridge: float = 1e-3) -> LanguageModel:
    """Fit on labelled texts; the first ``landmarks`` texts in turn over the languages span the kernel's space."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    place = {name: 0 for name in names}
    turn = []
    for i, language in enumerate(languages):
        turn.append((place[language], i))
        place[language] += 1

    def spectra(chosen: list[str]) -> np.ndarray:
        rows = np.stack([gram_presence(t) for t in chosen]).astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))

    base = spectra([texts[i] for _, i in sorted(turn)[:landmarks]])
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    # Texts are compared with the landmarks a few at a time; only the small results are kept.
    mapped = np.concatenate([spectra(texts[i:i + _ROWS]) @ base.T for i in range(0, len(texts), _ROWS)]) @ root
    target = (np.array(languages)[:, None] == np.array(names)).astype(float)
    # Languages weigh the same however many examples they have.
    weight = 1 / (target.sum(0)[np.argmax(target, 1)] * len(names))
    solved = np.linalg.solve((mapped * weight[:, None]).T @ mapped + ridge * np.eye(mapped.shape[1]) / len(names),
                             (mapped * weight[:, None]).T @ target)
    return LanguageModel(names, (base.T @ (root @ solved)).astype(np.float32))


def train_language_model(labelled: DataFrame, per_language: int = 500, landmarks: int = 200) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), about ``per_language`` rows of each language."""
    usable = labelled.where("lang is not null and text is not null")
    rows = sample_per_label(usable.select("doc_id", "text", "lang"), "lang", per_language).select("text", "lang")
    texts, languages = [], []
    for row in rows.toLocalIterator():
        if has_letter(row.text):
            texts.append(row.text)
            languages.append(row.lang)
    return fit_kernel_ridge(texts, languages, landmarks)


def predictions(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see :func:`identify_languages`."""
    names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
    spoken = [i for i, t in enumerate(texts) if t and model.languages and has_letter(t)]
    if spoken:
        scores = model.scores([texts[i] for i in spoken])
        best[spoken] = np.clip(scores.max(1), 0, 1)
        for i, top in zip(spoken, scores.argmax(1).tolist()):
            names[i] = model.languages[top]
    return names, best


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score of every row of ``docs``, from the whole text alone.

    ``score`` is the winning regression's value held to 0..1.  Null texts, texts
    without a letter, and all texts if the model knows no language, are ``und``
    with score 0.  Repeated rows and rows without a doc_id keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                names, scores = predictions(shared.value, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text :func:`identify_languages` gives a language.

    The score has no part in it, since it falls with the length of a text.  If
    the model knows no language, all texts with a letter stay.  Rows pass through
    whole, so repeated rows, null ids and other columns need no join.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                texts = part.column(at).to_pylist()
                if shared.value.languages:
                    kept = [name != UNKNOWN for name in predictions(shared.value, texts)[0]]
                else:
                    kept = [bool(t and has_letter(t)) for t in texts]
                yield part.filter(pa.array(kept, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
