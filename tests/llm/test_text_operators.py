"""Text and vector operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from climstar.llm import (language, mixture, pieces, quality, secret_scan, simhash, token_store, topk, toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, component_id string"
# Made-up texts: copies, a near copy, repeated words and lines, odd signs, null and empty.
LONG = " ".join(f"word{i % 97}x{i}" for i in range(3000))
TEXTS = [None, "", "   \n ", "one", "one", "A b C d e f g", "a B c D e f g", LONG, LONG + " tail", "x x x x x x",
         "same line\nsame line\n\nother", "café naïve 日本 \U0001F600 \x1c end", "1 + 1 = 2 & so <on>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", "en", "b", "clash")], DOCS)


def test_near_duplicates_match_brute_force(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = [int(r.fingerprint, 16) for r in found]
    group = list(range(len(found)))
    for _ in group:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 3) for x in prints]
    for i, row in enumerate(found):
        ids = [r.doc_id for r, g in zip(found, group) if g == group[i] and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (3, 4)").count() == 1


def test_survivors_are_chosen_by_row(spark):
    # Made-up rows: an id with two texts, one of them a copy of a smaller id's, and copies without an id.
    a, b, c = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(1, a), (2, a), (2, b), (2, b), (None, c), (None, c), (None, a)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == [(0, c), (1, a), (2, b)]


def test_survivors_keep_columns_of_any_name(spark):
    rows = [(1, "one two three four", "a", "b", "c"), (2, "one two three four", "d", "e", "f"), (3, "other words here now", "g", "h", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string, last string, gone_id string")
    assert sorted(map(tuple, simhash.keep_one_of_each_group(docs).collect())) == [rows[0], rows[2]]


def test_crowded_buckets_keep_every_link(spark):
    random = np.random.default_rng(1)
    centre = int(random.integers(1 << 62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in random.integers(0, 62, (150, 2))}
    frame = spark.createDataFrame([(x,) for x in near], "fp long")
    parent = {x: x for x in near}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for row in simhash.fingerprint_links(frame, radius=3, split_above=20).collect():
        parent[root(row.a)] = root(row.b)
    expected = {x: x for x in near}
    for _ in near:
        step = {x: min(expected[y] for y in near if (x ^ y).bit_count() <= 3) for x in near}
        if step == expected:
            break
        expected = step
    assert len({root(x) for x in near}) == len(set(expected.values()))


def test_quality_counts_match_brute_force(docs):
    for row, text in [(r, TEXTS[r.doc_id]) for r in quality.text_counts(docs).collect() if r.doc_id is not None]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_and_cutoffs(spark):
    from math import comb, log
    from pyspark.sql import functions as F
    tail = spark.range(1).select(quality.log_binomial_tail(F.lit(3).cast("long"), F.lit(900).cast("long"), 0.01)).first()[0]
    assert tail == pytest.approx(log(sum(comb(900, j) * 0.01 ** j * 0.99 ** (900 - j) for j in range(4))))
    # 3000 good texts and 300 made of signs: only the latter may go; a stratum with few labels loses nothing.
    text = F.when(F.col("id") % 11 == 0, F.repeat(F.lit("a### "), 60)).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), i)), " "))
    rows = spark.range(3300).select(F.col("id").alias("doc_id"), text.alias("text"),
                                    F.when(F.col("id") < 3250, "en").otherwise("xx").alias("lang"))
    labels = rows.select("doc_id", (F.col("doc_id") % 11 != 0).cast("int").alias("quality"))
    found = quality.judge_quality(rows, labels, max_repeat_percent=100).groupBy("kept").count()
    assert {r.kept: r["count"] for r in found.collect()} == {True: 3004, False: 296}


def test_token_files_round_trip(spark, docs, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    found = token_store.store_and_read_ids(docs, vocabulary, str(tmp_path)).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, doc in zip(found, rows, strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_equal_the_library_and_decode(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in pieces.encode_documents(docs, file).where("doc_id is not null").collect():
        assert row.piece_ids == library.encode(TEXTS[row.doc_id] or "") and row.round_trip


def test_unigram_path_has_the_best_score():
    coder = object.__new__(pieces.PieceCoder)
    coder.setup({"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}, [-1.0, -1.5, -1.2, -3.0, -2.1], merges=False)
    assert dict(coder.encode_words({"abab", "aba", "b"})) == {"aba": ["aba"], "abab": ["ab", "ab"], "b": ["b"]}


def test_secrets_by_pattern_and_by_tagger(spark):
    # All keys and passwords here are made up for the test.
    random = np.random.default_rng(3)
    key = lambda n: "".join(random.choice(list("0123456789abcdef"), n))
    plain = "some plain words about rain in 2019 and 12 cats at 10:30 today"
    texts = [t for _ in range(120) for t in (f"{plain} password={key(18)} more", f'{plain} token = "{key(40)}" end', plain)]
    tagger = secret_scan.fit_tagger(texts, passes=4)
    assert [k for *_, k in secret_scan.find_secrets(f"then pass={key(18)} came", tagger)] == ["model"]
    assert secret_scan.find_secrets(plain, tagger) == []
    assert secret_scan.pattern_spans("token=abc secret: abcdef") == [(10, 24, "assign")]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "PassWord='hunter22'")], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(rows, tagger).orderBy("doc_id").collect()] == [None, "", "[SECRET]'"]


def test_secrets_of_letters_are_found_by_their_neighbours():
    # All passwords here are made up for the test.
    random = np.random.default_rng(4)
    word = lambda: "".join(random.choice(list("abcdefghijklmnoprstuvw"), 6)).title()
    plain = "Some plain words about Rain and cats with one = sign"
    texts = [t for _ in range(150) for t in (f"{plain} password = {word()}{word()}{word()} more", f"{plain} secret: {word()}{word()} end", plain)]
    tagger = secret_scan.fit_tagger(texts)
    for text, value in (("then pwd = CorrectHorseBattery came", "CorrectHorseBattery"), ("Authorization: Bearer QWxhZGRpbjpvcGVu", "QWxhZGRpbjpvcGVu")):
        assert value not in secret_scan.redacted(text, secret_scan.find_secrets(text, tagger), "")
    assert secret_scan.find_secrets(plain, tagger) == []
    # The neighbouring words count, and leaving out hopeless tokens changes no path.
    scores = [tagger.scores(t, t.split())[1] for t in ("secret Rain more", "about Rain more", "about Rain and")]
    assert len({tuple(s) for s in scores}) == 3
    noise = random.normal(0, 4, (400, 3)) + [6, 0, 0]
    assert tagger.best_tags(noise).tolist() == tagger._path(noise, False)


def test_passwords_unlike_those_of_the_corpus_are_found():
    # All keys and passwords here are made up for the test; the corpus only holds hexadecimal ones.
    random = np.random.default_rng(8)
    key = lambda: "".join(random.choice(list("0123456789abcdef"), 20))
    plain = "Some plain words about Rain in 2019 and 12 cats, at 10:30 today"
    texts = [t for _ in range(150) for t in (f"{plain} password={key()} more", f'{plain} token = "{key()}" end', plain)]
    varied = secret_scan.vary_secrets(texts)
    changed = sum(a != b for a, b in zip(texts, varied))
    assert 110 < changed < 190 and varied[2::3] == texts[2::3]
    tagger = secret_scan.fit_tagger(varied)
    # New values under a name that no pattern knows: words, words with digits and Base64.
    new = [t.replace("token", "pwd") for t in secret_scan.vary_secrets(['then token = "123456" came'] * 200, share=1, seed=99)]
    found = [t.split('"')[1] not in secret_scan.redacted(t, secret_scan.find_secrets(t, tagger), "") for t in new]
    assert sum(found) >= 190
    assert secret_scan.find_secrets(plain, tagger) == []


def test_passwords_with_signs_are_redacted_whole():
    # All passwords here are made up for the test.
    random = np.random.default_rng(5)
    key = lambda: "".join(random.choice(list("abcdefgABCDEFG0123456789"), 14))
    plain = "some plain words about rain in 2019 and 12 cats"
    tagger = secret_scan.fit_tagger([t for _ in range(150) for t in (f'{plain} password="{key()}" more', f"{plain} token = '{key()}' end", plain)])
    for text, left in (('so password="Summer24!Rain#9" came', 'so *" came'), ("so token = 'Summer24!Rain#9', then", "so *', then"),
                       ('so password="Summer24Rain9" came', 'so *" came')):
        spans = secret_scan.find_secrets(text, tagger)
        assert secret_scan.redacted(text, spans, "*") == left
        assert spans[0][2] == "assign" and len(spans) == 1 + ("!" in text)


def test_rare_secrets_are_learned_from(spark):
    from pyspark.sql import functions as F
    # The keys are made up for the test: 5 in 60,000 texts.
    text = F.when(F.col("id") % 12_000 == 5_000, F.concat(F.lit("some token = "), F.sha1(F.col("id").cast("string")))).otherwise("some words")
    tagger = secret_scan.train_secret_tagger(spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text")), per_kind=5)
    assert tagger.weights.any()


def test_mixture_reaches_target_shares(spark):
    from pyspark.sql import functions as F
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                      F.when(F.col("id") < 15_000, "big").otherwise("small").alias("source"))
    mixed = mixture.mix_sources(rows, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert mixed.columns == ["doc_id", "text", "source", "copy"] and mixture.mix_sources(rows.limit(0)).count() == 0


def test_mixture_keeps_columns_of_any_name_and_reaches_high_rates(spark):
    from pyspark.sql import functions as F
    names = ["of", "key", "row", "copies", "steps", "draws", "order", "rate", "volume"]
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                    F.when(F.col("id") > 0, "big").alias("source"), *[F.lit(n).alias(n) for n in names])
    mixed = mixture.mix_sources(rows)
    assert mixed.columns == [*rows.columns, "copy"]
    assert {tuple(r) for r in mixed.select(*names).distinct().collect()} == {tuple(names)}
    # One short document should fill half of a large mix; repeated rows and null texts draw like others.
    few = spark.createDataFrame([(1, "a", "small"), (2, "b" * 120_000, "big"), (3, None, None), (3, None, None)],
                                "doc_id long, text string, source string")
    counts = {r.doc_id: r["count"] for r in mixture.mix_sources(few, {"small": 1, "big": 1}).groupBy("doc_id").count().collect()}
    assert counts[1] == pytest.approx(60_000, rel=0.03)
    assert counts.get(3, 0) % 2 == 0


def test_copies_follow_the_poisson_distribution(spark):
    from math import exp, factorial
    from pyspark.sql import functions as F
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.lit("a").alias("source"))
    drawn = mixture.mix_sources(rows, passes=1.7).groupBy("doc_id").count().groupBy(F.col("count").alias("copies")).count()
    found = {r.copies: r["count"] for r in drawn.collect()}
    for copies in range(1, 6):
        assert found[copies] == pytest.approx(20_000 * exp(-1.7) * 1.7 ** copies / factorial(copies), rel=0.12)


def test_common_words_outlive_rare_ones(monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_WORDS", 300)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache, library = token_store.WordCache(vocabulary), Tokenizer.from_file(vocabulary)
    for i in range(40):
        text = " ".join(f"Common{chr(97 + k)}, É{chr(97 + k)}! rare{i}x{k}" for k in range(20)) + " it's J\u030c \u0130 ΑΣ."
        assert cache.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(cache.cache) < 600
    assert "Commona," in cache.cache and "rare0x0" not in cache.cache


def test_top_matches_equal_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-9, 9, (400, 6))
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (900, None), (None, [1] * 6), (901, [1])],
                                 "vec_id long, vector array<long>")
    expected = [(q, r + 1, int(i), int(vectors[i] @ vectors[q])) for q in range(0, 400, 50) for r, i in enumerate(
        sorted((i for i in range(400) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:5])]
    # Neither the partitions of the input nor repeated rows nor the size of the query groups change the result.
    for table, query_rows in ((rows.repartition(64), 8192), (rows.union(rows.where("vec_id < 60")), 3)):
        found = topk.top_matches(table, table.where("vec_id % 50 = 0"), k=5, query_rows=query_rows)
        assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected
    assert topk.top_matches(rows.limit(0), rows.limit(0)).count() == 0


def test_bounds_stop_the_search_early():
    random = np.random.default_rng(6)
    centres = random.integers(-900, 900, (40, 16))
    x = (centres[np.arange(8000) % 40] + random.integers(-9, 9, (8000, 16))).astype(float)
    table = np.array([np.sqrt(((x - p) ** 2).sum(1)) for p in x[:32]])

    class Counted(np.ndarray):
        scored = 0

        def __getitem__(self, rows):
            Counted.scored += len(rows)
            return np.asarray(self)[rows]
    scores, ids = topk.best_of_tile(x[7], 7, table[:, 7], np.arange(8000), x.view(Counted), (x ** 2).sum(1), table, 5)
    expected = sorted((i for i in range(8000) if i != 7), key=lambda i: (-(x[i] @ x[7]), i))[:5]
    assert ids.tolist() == expected and scores.tolist() == [x[i] @ x[7] for i in expected]
    assert Counted.scored < 4000


def test_archives_read_back(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u\n", None), (4, "u", ""), (5, "u", "é" * 9000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_and_read_pages(frame, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert all(found[i].payload_bytes == len((h or "").encode()) and
               found[i].payload_digest == warc.payload_digest((h or "").encode()) for i, _, h in pages)


def test_languages_and_toxicity_on_held_out_rows(spark, data_root):
    from climstar.llm.tables import holdout_fold
    from climstar.sources.tables import read_table
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = holdout_fold("doc_id") == 0
    model = language.train_language_model(docs.where(~held))
    right = language.identify_languages(docs.where(held), model).join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))")
    assert right.first()[0] > 0.97
    scored = toxicity.score_toxicity(docs.where(held), toxicity.train_toxicity_model(docs, labels.where(~held)))
    assert scored.join(labels, "doc_id").selectExpr("avg(int(predicted = toxic))").first()[0] > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "42 !"), (3, "½ ² 5")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(odd, model).collect()} == {"und"}


def test_short_texts_and_unlabelled_tables_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "This."), (2, "Oui"), (3, "42 !"), (4, None), (5, "")], "doc_id long, text string")
    long = ["the rain in the north was heavy and the river rose " * 9, "la pluie dans le nord et les rivières montent " * 9]
    for model in (language.fit_kernel_ridge(long, ["en", "fr"]), language.fit_kernel_ridge([], [])):
        assert {r.doc_id for r in language.keep_recognised(rows, model).collect()} == {1, 2}


def test_toxicity_prior_counts_all_documents(spark):
    from pyspark.sql import functions as F
    from climstar.llm.tables import sample_per_label
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    chosen = [r.doc_id for r in sample_per_label(labels, "toxic", 60, seed=9).collect()]
    text, odds = F.when(F.col("toxic") == 1, "nasty words").otherwise("kind words"), []
    for others in ("words", "nasty words"):  # only documents outside the sample differ
        docs = labels.select("doc_id", F.when(F.col("doc_id").isin(chosen), text).otherwise(others).alias("text"))
        odds.append(toxicity.train_toxicity_model(docs, labels, per_label=60, prior_words=20.0).words["nasty"])
    assert odds[0] != pytest.approx(odds[1], rel=1e-3)


def test_maximal_segments_match_their_definition():
    assert toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
