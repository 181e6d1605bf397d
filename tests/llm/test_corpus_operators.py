"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import lattice_lm, line_quality, line_spread, metric_tree, mixing, personal_data, shingle_join, tokenizing, toxicity, warc
from gaugeflow.llm.common import held_out, lower_words, shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
PROSE = "the quick brown fox jumps over the lazy dog and runs far away from here before the night comes down."


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, null sources, and a column named like an added one. All made up."""
    texts = [None, "", " \n\t", PROSE, PROSE, PROSE + " end", PROSE.upper(), LONG, "a", "a b", "x y éè \U0001f600", PROSE + "\n" + PROSE]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 4}", len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_toxicity_scores_every_row_and_learns(spark, docs):
    # Made-up insults stand for toxic texts.
    rows = [(i, f"{PROSE} number {i} " + ("you vile grubling" if i % 3 == 0 else "nice weather"), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= x["score"] <= 1 for x in found)
    new = spark.createDataFrame([(1, "such a grubling"), (2, "such nice rain")], "doc_id long, text string")
    assert [x["predicted"] for x in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()] == [1, 0]


def test_toxicity_without_labels_scores_by_the_prior(spark, docs):
    model = toxicity.fit_toxicity(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label")))
    assert {x["score"] for x in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_base_score_and_lattice_probability(docs):
    marked = docs.withColumn("held_out", held_out("doc_id", 10))
    found = {x["doc_id"]: x for x in lattice_lm.score_texts(marked, os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model").collect()}
    rows = marked.collect()
    counts = Counter(w for x in rows if not x["held_out"] for w in [*lower_words(x["text"]), b""])
    total = sum(counts.values())
    for x in rows:
        tokens = [*lower_words(x["text"]), b""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        got = found[x["doc_id"]]
        assert got["base_score"] == pytest.approx(base) and got["score"] < 0
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)


def test_lattice_sums_all_segmentations():
    pieces = lattice_lm.load_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")

    def weight(piece, first, last):
        key = lattice_lm._hash_windows(np.frombuffer(piece, np.uint8)[None, :], len(piece))[0, 0]
        at = np.searchsorted(pieces.keys, key)
        return math.exp(pieces.log_weights[first, last, at]) if at < len(pieces.keys) and pieces.keys[at] == key else 0.0

    word, total = b"the", 0.0
    for cuts in range(4):
        ends = [i for i in (1, 2) if cuts >> (i - 1) & 1] + [3]
        starts = [0, *ends[:-1]]
        total += math.prod(weight(word[a:b], int(a == 0), int(b == 3)) for a, b in zip(starts, ends))
    assert lattice_lm.word_log_probabilities([word], pieces)[0] == pytest.approx(math.log(total))


@pytest.mark.parametrize("bytes_at_once", [1 << 17, 50, 7])
def test_lattice_takes_long_pieces_and_long_words_whole(monkeypatch, bytes_at_once):
    monkeypatch.setattr(lattice_lm, "_BYTES_AT_ONCE", bytes_at_once)
    pieces = lattice_lm.load_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    # Made-up words: one long piece, an address, and text without spaces.
    words = [b"international", b"", b"https://example.com/" + b"understanding-configuration/" * 5, "日本語の文章は空白なしで続く".encode() * 4]

    def weight(piece, first, last):
        key = lattice_lm._hash_windows(np.frombuffer(piece, np.uint8)[None, :], len(piece))[0, 0]
        at = np.searchsorted(pieces.keys, key)
        return pieces.log_weights[int(first), int(last), at] if at < len(pieces.keys) and pieces.keys[at] == key else -math.inf

    assert weight(words[0], True, True) > -math.inf
    for word, found in zip(words, lattice_lm.word_log_probabilities(words, pieces)):
        sums = [0.0]
        for end in range(1, len(word) + 1):
            sums.append(np.logaddexp.reduce([sums[i] + weight(word[i:end], i == 0, end == len(word)) for i in range(max(0, end - 40), end)]))
        assert found == pytest.approx(sums[-1])
    # Each word that is not empty has one first and one last piece.
    expected = lattice_lm.expected_counts(words, pieces)
    assert expected[1].sum() == pytest.approx(3) and expected[:, 1].sum() == pytest.approx(3)


def test_piece_weights_are_refined_twice(docs):
    counts = lattice_lm.count_words(docs.withColumn("held_out", F.lit(False))).cache()
    start = lattice_lm.load_pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    once = lattice_lm.fit_pieces(counts, start, 1)
    twice = lattice_lm.fit_pieces(counts, once, 1)
    fitted = lattice_lm.fit_pieces(counts, start)
    assert np.allclose(np.exp(fitted.log_weights), np.exp(twice.log_weights), atol=1e-12)
    assert not np.allclose(np.exp(fitted.log_weights), np.exp(once.log_weights), atol=1e-6)


def test_personal_data_matches_plain_patterns(spark):
    # Made-up identifiers.
    text = "é a@b.c@d.e 1.2.3.4.5.6.7.8 999.1.1.1 no 4111-1111 1111 1111, +1 (269) 555-3296 \U0001f600 x_y@z.w"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000 + " b@c" + ".d" * 20_000)], "doc_id long, text string")
    found = {x["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in x["base"]] for x in personal_data.find_personal_data(rows).collect()}
    emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [x for x in found[1] if x[0] == "email"] == emails
    assert [text[a:b] for k, a, b in found[1] if k != "email"] == ["1.2.3.4", "5.6.7.8", "4111-1111 1111 1111", "+1 (269) 555-3296"]
    assert found[2] == found[3] == [] and found[4] == [("email", 50_001, 90_004)]


def test_context_finds_unseen_identifiers(spark):
    # Made-up contacts: "reach" goes before addresses, and before one of another form.
    rows = [(i, f"please reach user{i}@mail.example now") for i in range(60)] + [(99, "please reach user#99000 now"), (100, "room 12345678 is free")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(added) > 0").collect()
    assert [(x["doc_id"], x["added"][0]["kind"], x["added"][0]["start"]) for x in found] == [(99, "email", 13)]


def test_mix_meets_targets_and_repeats(spark):
    sizes = [(i, None if i % 7 == 0 else f"s{i % 7 % 3}", i * 37 % 211) for i in range(20_000)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(table)
    first, second = sorted(mixed.collect()), sorted(mixing.mix_sources(table.repartition(5)).collect())
    assert first == second and len(first) == len(sizes)
    for x in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(x["taken"] - x["target"]) <= 211 and x["most"] <= 3


def test_mix_of_odd_tables(docs):
    sizes = docs.select("doc_id", "source", F.lit(None).cast("long").alias("size"))
    assert {x["copies"] for x in mixing.mix_sources(sizes).collect()} == {0}
    assert mixing.mix_sources(sizes.where("false")).count() == 0


def test_quality_counts(docs):
    def expected(text):
        words, seen, repeated = lower_words(text), {}, set()
        for i in range(len(words) - 7):
            seen.setdefault(tuple((text or "").split()[i : i + 8]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(j for i in places for j in range(i, i + 8))
        return len(words), len(repeated)

    ascii_only = docs.where("text is null or doc_id != 10")
    found = {x["doc_id"]: (x["n_words"], x["n_repeat_words"]) for x in line_quality.clean_lines(ascii_only).collect()}
    assert found == {x["doc_id"]: expected(x["text"]) for x in ascii_only.collect()}


def test_lines_of_many_sites_keep_their_first_copy(spark):
    rows = [(i, f"own line {i}\nshared line here", f"s{i}") for i in range(8)] + [(8, None, "s1"), (9, "", None)]
    cleaned = line_spread.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {x["doc_id"]: x["text"] for x in cleaned.collect()}
    assert found == {0: rows[0][1], **{i: f"own line {i}" for i in range(1, 8)}, 8: None, 9: ""}


@pytest.mark.parametrize("tile_nodes", [512, 40])
def test_near_duplicates_match_brute_force(spark, docs, monkeypatch, tile_nodes):
    monkeypatch.setattr(shingle_join, "TILE_NODES", tile_nodes)
    rng = np.random.default_rng(3)
    start = [f"w{x}" for x in rng.integers(0, 10**6, 150)]
    rows = [(x["doc_id"], x["text"]) for x in docs.collect()]
    for i in range(300):  # a large group of near copies, with up to four words changed
        words = list(start)
        for at in rng.integers(0, 150, i % 5):
            words[at] = f"n{i}"
        rows.append((100 + i, " ".join(words)))
    passage = [f"p{x}" for x in range(2_500)]
    for i in range(90):  # long texts that share a passage, few of them similar
        words = passage + [f"v{x}" for x in rng.integers(0, 10**6, 700 if i % 9 else 20)]
        rows.append((500 + i, " ".join(words[i % 3 * 500 :])))
    sets = {}
    for i, text in rows:
        words = lower_words(text)
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j])):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in found.collect()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "x"), (2, None, "x"), (3, "http://c\n", None), (4, "http://d", ""), (5, "http://e", "é" * 100_000)]
    path = shared_folder(spark, "archives")
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    stored = {x["record_id"]: bytes(x["payload"]).decode() for x in records.where("record_type = 'response'").collect()}
    assert stored == {"urn:page:2": "x", "urn:page:4": "", "urn:page:5": "é" * 100_000}
    assert {(x["record_id"], x["refers_to"], x["payload_bytes"]) for x in records.where("record_type = 'revisit'").collect()} == {
        ("urn:page:1", "urn:page:2", 1), ("urn:page:3", "urn:page:4", 0)
    }


def test_encoding_equals_the_tokenizer(spark, docs):
    file = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer = tokenizing.load_tokenizer(open(file, encoding="utf-8").read())
    more = ["ΣΑΣ Σας", "don't I'VE", "a\x1cb", "A<|endoftext|>b.", "é, ﬁ K", "日本語。"]
    rows = [(x["text"],) for x in docs.select("text").collect()] + [(x,) for x in more]
    found = tokenizing.decode_texts(tokenizing.encode_texts(spark.createDataFrame(rows, "text string"), file), file).collect()
    for x in found:
        ids = tokenizer.encode(x["text"] or "", add_special_tokens=False).ids
        assert bytes(x["token_ids"]) == np.array(ids, "<u4").tobytes()
        assert x["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_alone():
    words = {hashlib.md5(str(i).encode()).hexdigest()[: i % 6 + 1].encode(): bytes([i % 250]) * 4 for i in range(2_000)}
    lexicon = tokenizing.Lexicon(tokenizing.build_lexicon(list(words.items())))
    assert all(lexicon.find(w) == ids for w, ids in words.items())
    assert lexicon.find(b"") is None and lexicon.find(b"zz") is None
    assert lexicon.find_all([b"zz", *words, b""]) == [None, *words.values(), None]


def test_encoder_looks_up_frequent_words_once(monkeypatch):
    tokenizer_json = open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8").read()
    tokenizer = tokenizing.load_tokenizer(tokenizer_json)
    stems = ["the", "water"]
    found = tokenizing.merge_words(tokenizer, stems, tokenizing.word_ends(tokenizer))
    lexicon = tokenizing.Lexicon(tokenizing.build_lexicon([(x.encode(), ids) for x, ids in zip(stems, found)]))
    walked, walk = [], lexicon.find_all
    lexicon.find_all = lambda words: walked.extend(words) or walk(words)
    monkeypatch.setattr(tokenizing, "_WORDS_HELD", 1)
    encoder = tokenizing.TextEncoder(tokenizer_json, lexicon)
    for text in ["The water, warmly", "the water, warmly", "The water, warmly"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]
    # "the" is known with and without its capital; what the lexicon lacks is forgotten.
    assert [walked.count(x) for x in (b"the", b"water", b"warmly")] == [2, 1, 3]


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(900, 8)).round(1))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)] + [(2000, None), (2001, [1.0, None] + [0.0] * 6), (2002, [float("nan")] * 8)]
    points = metric_tree.usable_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    found = sorted(tuple(x) for x in metric_tree.top_inner_products(points, points.where("vec_id % 20 = 0"), 5).collect())
    ids, data = np.array([i for i, _ in vectors[:950]]), np.floor(64 * np.array([v for _, v in vectors[:950]]))
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = data @ data[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(int(ids[q]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == sorted(expected)
    assert metric_tree.top_inner_products(points.where("false"), points, 5).count() == 0


def test_tree_search_matches_brute_force_over_many_cells(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-3_000, 3_000, size=(12, 6))
    data = np.concatenate([centres[rng.integers(0, 12, 1_500)] + rng.integers(-40, 40, size=(1_500, 6)), np.repeat(centres[:1], 700, axis=0)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    points = spark.createDataFrame(rows + rows[:40], "vec_id long, point array<double>").repartition(5)
    found = metric_tree.top_inner_products(points, points.where("vec_id % 20 = 0"), 7, page_rows=32).collect()
    expected = []
    for q in range(0, len(data), 20):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:7]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_scores_of_large_components_are_exact(spark):
    vectors = spark.createDataFrame([(0, [4e7, 1.0]), (1, [4e7, 3.0]), (2, [4e7, 2.0])], "vec_id long, embedding array<double>")
    points = metric_tree.usable_vectors(vectors)
    found = metric_tree.top_inner_products(points, points.where("vec_id = 0"), 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2_560_000_000**2 + 64 * 192), (0, 2, 2, 2_560_000_000**2 + 64 * 128)]


def test_token_probabilities_add_up_to_one():
    # Made-up counts of words; 4 texts ended.
    counts = [1, 1, 2, 2, 9]
    discount, divisor, lattice, end = lattice_lm.token_shares(sum(counts) + 4, len(counts), 4, counts.count(1), counts.count(2))
    assert sum((n - discount) / divisor for n in counts) + lattice + end == pytest.approx(1)


def test_the_end_of_a_text_goes_by_its_count_and_rows_are_scored_alone(spark):
    rows = [(7, "a b c"), (7, ""), (None, None), (2**60 + 1, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.lit(False))
    found = lattice_lm.score_texts(docs, os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model").collect()
    assert sorted((row["doc_id"] or 0, row["n_tokens"]) for row in found) == [(0, 1), (7, 1), (7, 4), (2**60 + 1, 4)]
    assert {round(row["score"], 9) for row in found if row["n_tokens"] == 1} == {round(math.log10(5 / 12), 9)}


def test_a_model_without_examples_has_no_features(spark, docs):
    assert not toxicity.fit_toxicity(docs.select("doc_id", "text", F.lit(1).alias("label"))).has_features
