"""Near-duplicate documents: SimHash fingerprints linked through covering masks.

A fingerprint bit is the majority of that bit over the hashes of a document's
word shingles.  Two fingerprints link when at most ``radius`` bits differ.

Every bit position gets a non-zero vector over {0, 1} of length radius + 1; each
non-zero vector v of that length gives a mask of the positions whose product
with v is odd.  The vectors of at most ``radius`` positions never span the whole
space, so some v is orthogonal to all of them and its mask leaves out every
differing bit: each pair within the radius shares a masked value in at least one
table.  No pair is missed, whatever the data.

Equal fingerprints are one node from the start.  A bucket that holds more
fingerprints than one task should compare is masked again over its remaining
bits; each pass halves the free bits, and few free bits leave room for few
different fingerprints, so splitting ends without dropping a candidate.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.llm.tables import stored
from climstar.operators.components import smallest_reachable

BITS = 64
HASH_SEED = 42
SPLIT_ABOVE = 2048  # fingerprints of one bucket that a task compares directly


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; zero for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space.  Repeated
    shingles count each time; a text with fewer words than a shingle hashes as
    one sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_hash, fp (the fingerprint as a signed long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts),
                                np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "fp"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash()).mapInArrow(
        run, "doc_id long, text_hash long, fp long")


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """2^(radius+1) - 1 masks as signed longs; any ``radius`` bits are all left out of one of them."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    random.Random(seed).shuffle(vectors)
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _group_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``members``: stars, never all pairs."""
    links, left = [], members
    while len(left) > 1:
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= radius
            reached, left = left[near], left[~near]
            frontier.extend(reached)
            links.extend((int(x), int(root)) for x in reached)
    return links


def _bucket_links(radius: int, split_above: int):
    """Stream rows sorted by (mask, key); yield links (kind 0) or members of a crowded bucket (kind 1)."""
    def batch_of(links: list[tuple[int, int]], kind: int) -> pa.RecordBatch:
        a, b = zip(*links)
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(links), pa.int32()), pa.array(a, pa.int64()),
                                           pa.array(b, pa.int64())], ["kind", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket, crowded = np.empty(0, np.int64), None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, key, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(fp)]
            # Buckets of one row need no work unless they touch the border of the batch.
            busy = (ends - starts > 1) | (starts == 0) | (ends == len(fp))
            for s, e in zip(starts[busy].tolist(), ends[busy].tolist()):
                if (mask[s], key[s]) != bucket:
                    if links := _group_links(held, radius):
                        yield batch_of(links, 0)
                    held, bucket, crowded = np.empty(0, np.int64), (mask[s], key[s]), False
                held = np.concatenate([held, fp[s:e]])
                if crowded or len(held) > split_above:
                    yield batch_of([(int(mask[s]), int(x)) for x in held], 1)
                    held, crowded = np.empty(0, np.int64), True
        if links := _group_links(held, radius):
            yield batch_of(links, 0)
    return run


def fingerprint_links(distinct: DataFrame, radius: int = 3, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """a, b: links that connect every two different ``fp`` of ``distinct`` within ``radius`` bits.

    Inside a bucket the links form a spanning forest, so their components are
    those of all pairs while their number stays below the bucket's size.
    """
    members = distinct.select(F.lit(0).cast("long").alias("mask"), "fp")
    links, level = None, 0
    while True:
        masks = covering_masks(radius, seed=level + 1)
        keyed = (members.select("fp", F.explode(F.array(*[F.col("mask").bitwiseOR(F.lit(m)) for m in masks]))
                                .alias("mask"))
                 .select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"))
        if level:
            keyed = keyed.distinct()
        found = stored(keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
                       .mapInArrow(_bucket_links(radius, split_above), "kind int, a long, b long"), "simhash-links")
        new = found.where("kind = 0").select("a", "b")
        links = new if links is None else links.unionByName(new)
        members = found.where("kind = 1").select(F.col("a").alias("mask"), F.col("b").alias("fp"))
        level += 1
        if members.isEmpty():
            return links


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, text_hash, fp, root, component_id of every row; rows of one group share ``root``, a fingerprint."""
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(fingerprint_links(distinct, radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), on="fp", how="left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, on="root").select("fp", "root", "component_id"), on="fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint, component_id: one row per row of ``docs`` (columns doc_id, text).

    ``fingerprint`` is 16 lower-case hexadecimal digits.  ``component_id`` is the
    smallest doc_id reachable over links of at most ``radius`` differing bits,
    the document's own included.  Null and empty texts share fingerprint zero
    and link like any other; rows without a doc_id keep a row and take part as
    bridges, and their component_id is null only if no linked row has an id.
    Other columns of ``docs`` are not read; an empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row with the smallest doc_id stays.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    stay, and of copies without a doc_id one stays if no copy has an id.
    """
    rows = stored(_grouped(docs, shingle_words, radius).select("doc_id", "text_hash", "root"), "simhash-groups")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")
    survivors = rows.groupBy("root").agg(F.min(order).alias("row")).select("row.*")
    # The documents travel as one value, so that their columns cannot clash with the key's.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").isNull().alias("last"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), _text_hash())
    # The same join at every size: texts move once, to where the short list of survivors is hashed.
    kept = keyed.join(survivors.hint("shuffle_hash"), on=["last", "id", "text_hash"], how="left_semi")
    if not rows.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["last", "id", "text_hash"])  # lies in the same partitions already
    return kept.select("doc.*")
