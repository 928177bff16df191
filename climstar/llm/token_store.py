"""Token ids of documents in compact binary files with direct access to each document.

One zstandard dictionary is trained on the serialized ids of a bounded sample of
documents and shared by all files, so that even short documents, each compressed
on its own, find their common id runs in it.

File format (integers are little-endian):

* header: ``TOKS``, bytes per id (uint32: 2 or 4), SHA-256 of the dictionary (32 bytes)
* one zstandard frame per document with its ids
* index: arrays of n doc_id (int64), has_id (uint8), end offset of the frame
  (int64) and number of ids (int64)
* footer: n (uint64), position of the index (uint64)

Documents lie in ascending order of doc_id, within a file and from file to file.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climstar.llm import shared_files
from climstar.llm.tables import stored
from climstar.session import fresh_work_dir

MAGIC = b"TOKS"
CACHED_WORDS = 400_000
BYTES_PER_FILE = 64 << 20  # of text, about
_END_SIGNS = ".,;:!?#$%&*"
_ENDED_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_END_SIGNS}]+)")


class WordCache:
    """Encode texts with a tokenizer, each distinct word once.

    Only for vocabularies that drop white space: there a text's ids are those of
    its words in a row.  Words not seen before are encoded together, set apart
    by a sign (NUL) whose id ends no other word.  Where the vocabulary also sets
    signs apart from letters, a word with signs at its end is put together from both.

    Beyond CACHED_WORDS the words that have not come up again since they were
    stored, or since the last such clearance, make room; common words stay.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        with open(vocabulary, encoding="utf-8") as file:
            self.lower = '"Lowercase"' in json.dumps(json.load(file).get("normalizer"))
        self.mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        split = self.tokenizer.pre_tokenizer
        self.signs_apart = split is not None and all(
            len(split.pre_tokenize_str(f"ab{sign}")) == 2 for sign in _END_SIGNS)
        self.cache: dict[str, bytes] = {}
        self.idle: set[str] = set()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _lowered(self, text: str) -> str:
        """Lower case where Python and the tokenizer agree on it: in texts of Latin-1 characters."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        return text.lower()

    def _add(self, words: list[str]) -> None:
        cache = self.cache
        alone = [w for w in words if "\0" in w or len(self.mark) != 1]
        for word in alone:
            cache[word] = self._encode(word).tobytes()
        together = [w for w in words if w not in cache] if alone else words
        for start in range(0, len(together), 100):
            part = together[start:start + 100]
            ids = self._encode(" \0 ".join(part))
            data, marks = ids.tobytes(), (np.flatnonzero(ids == self.mark[0]) * 4).tolist()
            cache.update(zip(part, [data[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(data)])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            for word in self.idle:
                del cache[word]
            self.idle = set(cache)
        if self.lower:
            texts = [self._lowered(text) for text in texts]
        # str.split() also splits at four control signs that are no white space to the tokenizer.
        rows = [text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else [text] for text in texts]
        words = set().union(*rows)
        self.idle -= words
        new = [word for word in words if word not in cache]
        ended = {word: m.groups() for word in new if (m := _ENDED_WORD.fullmatch(word))} if self.signs_apart else {}
        parts = {part for pair in ended.values() for part in pair}.union(word for word in new if word not in ended)
        added = [part for part in parts if part not in cache]
        self._add(added)
        cache.update((word, cache[stem] + cache[signs]) for word, (stem, signs) in ended.items())
        self.idle.update(new, added)
        return [b"".join(map(cache.__getitem__, row)) for row in rows]


_encoders: dict[str, WordCache] = {}


def word_encoder(vocabulary: str) -> WordCache:
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordCache(vocabulary)
    return _encoders[vocabulary]


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int, width: int, sample_docs: int = 1000,
                     size: int = 65_536) -> bytes:
    """A dictionary trained on the ids of ``sample_docs`` documents chosen by a hash of their ids."""
    sample = docs.where("text <> ''").select("text").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    ids = word_encoder(vocabulary).encode([row.text for row in sample.toLocalIterator()])
    kept = [(np.frombuffer(i, "<u4").astype(f"<u{width}").tobytes() + end_id.to_bytes(width, "little"))[:size]
            for i in ids]
    try:
        return zstandard.train_dictionary(size, kept, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples: the sampled ids serve as a raw dictionary
        return b"".join(kept)[-size:] or bytes(8)


def write_ids(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, sample_docs: int = 1000,
              partitions: int | None = None) -> DataFrame:
    """Write the ids of every document below ``folder``; one row per file: part, file, n_docs, n_tokens.

    ``docs`` has doc_id and text.  ``end_id`` closes each document.  Null texts
    count as empty; rows without a doc_id come first; repeated rows are repeated.
    Unless ``partitions`` is given, the number of files grows with the volume of text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = 2 if max(word_encoder(vocabulary).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(train_dictionary(rows, vocabulary, end_id, width, sample_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, dictionary = word_encoder(vocabulary), zstandard.ZstdCompressionDict(shared.value)
        dictionary.precompute_compress(level=3)
        compressor, out = zstandard.ZstdCompressor(dict_data=dictionary), None
        ids, ends, counts = [], [], []
        for batch in batches:
            if out is None and batch.num_rows:
                uri, out = shared_files.create(folder, ".toks")
                out.write(MAGIC + struct.pack("<I", width) + hashlib.sha256(shared.value).digest())
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids.extend(part.column(0).to_pylist())
                for data in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
                    tokens = np.append(np.frombuffer(data, "<u4"), end_id).astype(f"<u{width}")
                    out.write(compressor.compress(tokens.tobytes()))
                    ends.append(out.tell())
                    counts.append(len(tokens))
        if out is not None:
            at = out.tell()
            for values, kind in (([i or 0 for i in ids], "<i8"), ([i is not None for i in ids], "u1"),
                                 (ends, "<i8"), (counts, "<i8")):
                out.write(np.array(values, kind).tobytes())
            out.write(struct.pack("<QQ", len(ids), at))
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [uri],
                                              "n_docs": [len(ids)], "n_tokens": [sum(counts)]})

    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(volume / BYTES_PER_FILE))
    written = (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(run, "part long, file string, n_docs long, n_tokens long"))
    files = stored(written, "token-files")
    shared_path = f"{folder.rstrip('/')}/dictionary"
    spark.createDataFrame([(bytearray(shared.value),)], "dictionary binary").write.parquet(shared_path)
    return files


class TokenFile:
    """Read single documents of a stored file by their position in it."""

    def __init__(self, uri: str, dictionary: bytes):
        self.source = shared_files.open_file(uri)
        header = self.source.read(40)
        if header[:4] != MAGIC or header[8:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} was not written with this dictionary")
        self.width = struct.unpack("<I", header[4:8])[0]
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        self.source.seek(self.source.size() - 16)
        n, at = struct.unpack("<QQ", self.source.read(16))
        self.source.seek(at)
        ids = np.frombuffer(self.source.read(8 * n), "<i8")
        known = np.frombuffer(self.source.read(n), "u1")
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.offsets = np.r_[40, np.frombuffer(self.source.read(8 * n), "<i8")]

    def tokens(self, position: int) -> np.ndarray:
        start, end = self.offsets[position:position + 2].tolist()
        self.source.seek(start)
        return np.frombuffer(self.decompressor.decompress(self.source.read(end - start)), f"<u{self.width}")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document in the files that ``write_ids`` listed.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    stored_dictionary = files.sparkSession.read.parquet(f"{folder.rstrip('/')}/dictionary").first()
    shared = files.sparkSession.sparkContext.broadcast(bytes(stored_dictionary.dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stored_file = TokenFile(uri, shared.value)
                counts, sums = [], []
                for position in range(len(stored_file.doc_ids)):
                    tokens = stored_file.tokens(position).astype("<u4")
                    counts.append(len(tokens))
                    sums.append(zlib.crc32(tokens.tobytes()))
                starts = first + np.cumsum([0, *counts[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stored_file.doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: its first id follows those of the files before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return (placed.repartition(max(1, files.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def store_and_read_ids(docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents and return what the files hold; see :func:`write_ids` and :func:`read_ids`."""
    folder = folder or fresh_work_dir(docs.sparkSession, "token-store")
    return read_ids(write_ids(docs, folder, vocabulary, end_id), folder)
