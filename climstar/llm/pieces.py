"""Encode texts with a SentencePiece vocabulary, and decode them, by shared-prefix Viterbi.

A marked word is a run of word marks with the letters that follow.  The distinct
marked words of a batch are sorted, so that the list is a trie read depth-first:
each word keeps the forward table of the characters that it shares with the
word before it and computes only the rest.

The forward table holds, for each prefix, the best path's score and last piece.
A unigram vocabulary scores a path by the sum of its pieces' scores.  A merge
(BPE) vocabulary scores a step 0 if its two pieces stay apart when their joined
text is merged, else minus infinity: a sequence is what merging gives exactly
when this holds for all neighbours, so the one surviving path gives the ids of
the merge procedure without running it on every word.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CACHED_WORDS = 400_000  # encoded words that a worker keeps between batches


class PieceCoder:
    """Encoder and decoder for one vocabulary file; ``merges`` tells a BPE vocabulary from a unigram one."""

    def __init__(self, model_file: str, merges: bool = True):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model, size = self.model, self.model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
        self.setup({text[i]: i for i in range(size) if plain[i]}, [model.get_score(i) for i in range(size)], merges)
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = model.unk_id()
        if self.byte_ids[0] == self.unknown:
            self.byte_ids = []
        self.bytes_of = [t.replace(MARK, " ").encode() if p else b"" for t, p in zip(text, plain)]
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        self.bytes_of[self.unknown] = " ⁇ ".encode()

    def setup(self, ids: dict[str, int], scores: list[float], merges: bool) -> None:
        self.ids, self.scores, self.merges = ids, scores, merges
        self.longest = max(map(len, ids), default=1)
        self.unknown_score = min(scores, default=0.0) - 10
        # Lengths of the pieces that end in given three letters, longest first, and always 2 and 1.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in ids:
            if len(piece) > 2:
                self.lengths[piece[-3:]] = (*self.lengths.get(piece[-3:], ()), len(piece))
        self.lengths = {k: (*sorted(set(v), reverse=True), 2, 1) for k, v in self.lengths.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.unit = re.compile(self._units(ids))

    @staticmethod
    def _units(ids: Iterable[str]) -> str:
        """Pattern of the smallest parts of a text whose borders no piece of the vocabulary crosses."""
        if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in ids):
            return "(?s).+"
        # Words can leave their commas if no piece goes on from a letter to anything else; a sign that
        # counts as a letter for the pattern but does go on (such as a superscript) is not taken for one.
        other = "_"
        while found := {m[0] for p in ids for m in re.findall(rf"([^\W\d{other}])[\W\d{other}]", p)}:
            other += "".join(found)
        letter = rf"[^\W\d{other}]"
        return rf"{MARK}*{letter}+|{MARK}*(?:[^{MARK}\n\w]|[\d{other}])+{letter}*|{MARK}+|\n"

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours, best score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                             if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=(0, 1))
            if at > 0:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _apart(self, before: str, piece: str) -> bool:
        """Whether merging ``before`` and ``piece`` joined leaves the two as they are."""
        if len(self.apart) > 300_000:
            self.apart.clear()
        known = self.apart[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def _merge_step(self, word: str, end: int, best: list[float], last: list[str]) -> None:
        """Extend the table to ``end``: the only piece that stays apart from the last piece before it."""
        ids, apart = self.ids, self.apart
        for length in self.lengths.get(word[max(0, end - 3):end]) or (2, 1):
            if length > end or (piece := word[end - length:end]) not in ids:
                continue
            before = last[end - length]
            if before not in ids:  # an unknown character never merges: what follows starts afresh
                before = ""
            fits = apart.get((before, piece))
            if fits or fits is None and self._apart(before, piece):
                last.append(piece)
                break
        else:
            last.append(word[end - 1])
        best.append(0.0)

    def _score_step(self, word: str, end: int, best: list[float], last: list[str]) -> None:
        """Extend the table to ``end`` by the piece with the best sum of scores."""
        top, chosen = best[end - 1] + self.unknown_score, word[end - 1]
        for start in range(max(0, end - self.longest), end):
            i = self.ids.get(word[start:end])
            if i is not None and best[start] + self.scores[i] > top:
                top, chosen = best[start] + self.scores[i], word[start:end]
        best.append(top)
        last.append(chosen)

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its pieces; a character outside the vocabulary is a piece of its own."""
        step = self._merge_step if self.merges else self._score_step
        previous, best, last = "", [0.0], [""]
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                step(word, end, best, last)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            pieces.reverse()
            yield word, pieces
            previous = word

    def _id_bytes(self, pieces: list[str]) -> bytes:
        out: list[int] = []
        for piece in pieces:
            i = self.ids.get(piece)
            if i is not None:
                out.append(i)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in piece.encode())
            elif out[-1:] != [self.unknown]:
                out.append(self.unknown)
        return struct.pack(f"<{len(out)}i", *out)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cache = self.cache
        rows = [self.unit.findall(self.model.normalize(text)) for text in texts]
        if len(cache) > CACHED_WORDS:
            cache.clear()
        missing = {unit for row in rows for unit in row if unit not in cache}
        for word, pieces in self.encode_words(missing):
            cache[word] = self._id_bytes(pieces)
        return [b"".join([cache[unit] for unit in row]) for row in rows]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the mark that encoding puts before a text is taken off again."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


_coders: dict[tuple[str, bool], PieceCoder] = {}


def piece_coder(model_file: str, merges: bool = True) -> PieceCoder:
    """The coder of a vocabulary file, kept for the life of the worker."""
    key = (model_file, merges)
    if key not in _coders:
        _coders[key] = PieceCoder(model_file, merges)
    return _coders[key]


def encode_documents(docs: DataFrame, model_file: str, merges: bool = True, batch_chars: int = 4_000_000) -> DataFrame:
    """doc_id, piece_ids, n_pieces, round_trip for every row of ``docs`` (columns doc_id, text).

    ``round_trip`` tells whether decoding ``piece_ids`` gives back the whole
    text.  Null and empty texts have no ids; rows without a doc_id and repeated
    rows keep their row; other columns are not read.  ``model_file`` must be
    readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_file, merges)
        for batch in batches:
            start = 0
            sizes = np.cumsum(np.array(pa.compute.binary_length(batch.column(1)).fill_null(0)))
            while start < batch.num_rows:  # long texts come in smaller groups
                base = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, base + batch_chars)))
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part.column(1).to_pylist()]
                encoded = coder.encode(texts)
                values = np.frombuffer(b"".join(encoded), "<i4")
                counts = np.fromiter((len(e) // 4 for e in encoded), np.int32, len(encoded))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                same = [coder.decode(values[a:b].tolist()) == t for a, b, t in zip(offsets, offsets[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                     pa.array(counts), pa.array(same)], ["doc_id", "piece_ids", "n_pieces", "round_trip"])
                start = end
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces int, round_trip boolean")
