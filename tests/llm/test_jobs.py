"""The named text and vector jobs and the corpus pipeline, over tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from climstar.llm import queries
from climstar.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    name = r"(?:(?i:password|passwd|secret|token|api_?key))"
    found = [(m.start(), m.end(), "assign") for m in
             re.finditer(rf"""{name}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))


def test_secret_spans(spark, folder):
    def row(doc_id, text):
        spans = base_spans(text or "")
        kinds = Counter(kind for *_, kind in spans)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
        return doc_id, kinds["assign"], kinds["access"], kinds["hex"], digest
    expected = Counter(row(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect())
    found = queries.secret_spans(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    assert any(r.n_assign for r in found)
    for r in found:  # the listed spans hold those of the patterns
        kept = ",".join(s for s in r.spans.split(",") if not s.startswith("model"))
        assert hashlib.sha256(kept.encode()).hexdigest() == r.base_sha256


def test_nearest_embeddings(spark, folder):
    vectors = {}
    for r in read_table(spark, folder, "embeddings").collect():
        if r.vec_id is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            steps = [int(np.floor(256 * float(x))) for x in r.embedding]
            vectors[r.vec_id] = min(vectors.get(r.vec_id, steps), steps)
    expected = []
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], x)), i) for i, x in vectors.items()
                        if i != query and len(x) == len(vectors[query]))
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], start=1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == sorted(expected)


@pytest.mark.parametrize("job", [queries.document_languages, queries.document_toxicity])
def test_held_out_rows_are_marked(spark, folder, job):
    docs = read_table(spark, folder, "documents").collect()
    found = job(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs)
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1


def test_corpus_pipeline(spark, folder):
    docs = {r.doc_id for r in read_table(spark, folder, "documents").collect() if any(map(str.isalpha, r.text or ""))}
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r.doc_id for r in found} <= docs
    assert all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in found)
