"""Language-model scores of whole texts from a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of an
existing subword vocabulary, found by a forward recursion in log space. The
vocabulary's own order gives the first piece weights; expectation
maximisation over all distinct training words refines them. A word
that training texts hold is one more piece of the lattice: absolute discounting
splits the probability between these whole words and the cut ones. Next to this
score stands that of a smoothed word-unigram model.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import checkpointed, documents, held_out, lower_words

# The end of a text, counted as a token. No word is empty.
END = b""
ROUNDS = 2
# Words with at least this share of all tokens are sent to every task; at most 1 / share words have it.
FREQUENT_SHARE = 1 / 1_000_000
_WORDS_HELD = 300_000
# Short words are taken together up to so many bytes, longer ones alone in stretches of so many.
_BYTES_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Pieces:
    """Sorted hashes of all pieces and their beginnings, with log weights by (first piece of a word?, last piece?, hash).

    A beginning that is no piece itself has no weight. ``longest`` is the bytes of the longest piece.
    """

    keys: np.ndarray
    log_weights: np.ndarray
    longest: int


@dataclass(frozen=True)
class _Lattice:
    """Nodes are numbered by their place in the word, then by word; arcs are sorted by the node they lead to."""

    offsets: np.ndarray  # first node of each place
    known: int  # places up to this one have no arcs to them
    ends: np.ndarray  # last node of each word
    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    entries: np.ndarray  # in the flattened log weights
    starts: np.ndarray  # first arc to each node after the known ones, and the number of arcs


def _add_byte(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x100000001B3) ^ following) * np.uint64(0x9E3779B97F4A7C15)


def _hash_windows(letters: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` bytes in the rows of a byte matrix."""
    width = letters.shape[1] - length + 1
    hashes = np.ones((letters.shape[0], width), np.uint64)
    for k in range(length):
        hashes = _add_byte(hashes, letters[:, k : k + width])
    return hashes


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a sentencepiece model as lower-case byte strings, with every single byte, weighted by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ranks: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", "").encode().lower()
        if not model.is_control(i) and not model.is_unknown(i) and not model.is_byte(i) and piece:
            ranks[piece] = min(ranks.get(piece, np.inf), -model.get_score(i))
    for byte in range(256):
        ranks.setdefault(bytes([byte]), 1e6)
    longest = max(map(len, ranks))
    keys, weights = [], []
    for length in range(1, longest + 1):
        beginnings = sorted({piece[:length] for piece in ranks if len(piece) >= length})
        keys.append(_hash_windows(np.frombuffer(b"".join(beginnings), np.uint8).reshape(-1, length), length)[:, 0])
        weights += [1 / (10 + ranks[x]) if x in ranks else 0.0 for x in beginnings]
    hashes = np.concatenate(keys)
    order = np.argsort(hashes)
    return Pieces(hashes[order], _logs(np.broadcast_to(np.array(weights)[order] / sum(weights) / 2, (2, 2, len(order)))), longest)


def _logs(weights: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weights)


def _lattice(words: list[bytes], pieces: Pieces, known: int, first: bool, last: bool) -> _Lattice:
    """The lattice of words, longest first, or of a stretch of one that begins ``known`` places early."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    rows = np.repeat(np.arange(len(words)), lengths)
    places = np.arange(len(letters)) - (np.cumsum(lengths) - lengths)[rows]
    left = lengths[rows] - places
    offsets = np.concatenate(([0], np.cumsum(np.cumsum(np.bincount(lengths)[::-1])[::-1])))
    tables = pieces.log_weights.ravel()
    at, hashes, length, arcs = np.arange(len(letters)), np.ones(len(letters), np.uint64), 0, []
    while len(at):
        hashes = _add_byte(hashes, letters[at + length])
        length += 1
        found = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
        begun = pieces.keys[found] == hashes
        at, hashes, found = at[begun], hashes[begun], found[begun]
        starts, row, full = places[at], rows[at], left[at] == length
        entries = found + len(pieces.keys) * (2 * (first & (starts == 0)) + (last & full))
        weights = tables[entries]
        whole = (weights > -np.inf) & (starts + length > known)
        arcs.append([x[whole] for x in (offsets[starts] + row, offsets[starts + length] + row, weights, entries)])
        at, hashes = at[~full], hashes[~full]
    sources, targets, weights, entries = map(np.concatenate, zip(*arcs))
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    # Every byte is a piece, so each node after the known ones has an arc to it.
    starts = np.flatnonzero(np.concatenate(([True], targets[1:] != targets[:-1], [True])))
    return _Lattice(offsets, known, offsets[lengths] + np.arange(len(words)), sources[order], targets, weights[order], entries[order], starts)


def _forward(lattice: _Lattice, before: np.ndarray) -> np.ndarray:
    """Log sums over all ways to each node, from those of the known places."""
    sums = np.empty(lattice.offsets[-1])
    done = lattice.offsets[lattice.known + 1]
    sums[:done] = before
    for low, high in zip(lattice.offsets[lattice.known + 1 : -1].tolist(), lattice.offsets[lattice.known + 2 :].tolist()):
        starts = lattice.starts[low - done : high - done + 1]
        arcs = slice(starts[0], starts[-1])
        sums[low:high] = np.logaddexp.reduceat(sums[lattice.sources[arcs]] + lattice.weights[arcs], starts[:-1] - starts[0])
    return sums


def _batches(words: list[bytes]):
    """Indexes of the words that aren't empty, longest first, in batches of bounded size. A word above that is alone."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    batch, size = [], 0
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        if batch and size + length > _BYTES_AT_ONCE:
            yield batch
            batch, size = [], 0
        batch.append(i)
        size += length
    if batch:
        yield batch


def _stretches(words: list[bytes], pieces: Pieces) -> list[tuple]:
    """What ``_lattice`` takes for each stretch of a batch. A stretch begins so early that any piece may reach into it."""
    size = len(words[0])
    stretches = []
    for at in range(0, size, _BYTES_AT_ONCE):
        known = min(at, pieces.longest - 1)
        part = [word[at - known : at + _BYTES_AT_ONCE] for word in words]
        stretches.append((part, pieces, known, at == known, at + _BYTES_AT_ONCE >= size))
    return stretches


def word_log_probabilities(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations."""
    total = np.zeros(len(words))
    for batch in _batches(words):
        sums = np.zeros(len(batch))
        for stretch in _stretches([words[i] for i in batch], pieces):
            lattice = _lattice(*stretch)
            sums = _forward(lattice, sums[-pieces.longest :] if lattice.known else sums)
        total[batch] = sums[lattice.ends]
    return total


def expected_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in the words, each taken once, under the present weights."""
    expected = np.zeros(pieces.log_weights.size)
    for batch in _batches(words):
        stretches = _stretches([words[i] for i in batch], pieces)
        before = [np.zeros(len(batch))]
        for stretch in stretches[:-1]:
            before.append(_forward(_lattice(*stretch), before[-1])[-pieces.longest :])
        after = None
        for stretch, sums in zip(reversed(stretches), reversed(before)):
            lattice = _lattice(*stretch)
            sums = _forward(lattice, sums)
            shares = np.exp(sums[lattice.sources] + lattice.weights - sums[lattice.targets])
            passed = np.zeros(len(sums))  # the share of segmentations that pass each node
            if after is None:
                passed[lattice.ends] = 1
            else:
                passed[-len(after) :] = after
            done = lattice.offsets[lattice.known + 1]
            bounds = lattice.starts[lattice.offsets[lattice.known + 1 :] - done].tolist()
            for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
                shares[low:high] *= passed[lattice.targets[low:high]]
                passed[lattice.sources[low:high]] += shares[low:high]  # arcs to one place have different sources
            expected += np.bincount(lattice.entries, shares, len(expected))
            after = passed[:done]
    return expected.reshape(pieces.log_weights.shape)


def _count_words(frames):
    """Partial counts of words in all and in training texts, handed on before they outgrow memory."""
    trained, rest = Counter(), Counter()

    def rows():
        words = list(trained.keys() | rest.keys())
        seen = [trained[w] for w in words]
        return pd.DataFrame({"word": words, "count": seen, "everywhere": [n + rest[w] for n, w in zip(seen, words)]})

    for frame in frames:
        for text, out in zip(frame["text"], frame["held_out"]):
            part = rest if out else trained
            part.update(lower_words(text))
            part[END] += 1
            if len(trained) + len(rest) > _WORDS_HELD:
                yield rows()
                trained, rest = Counter(), Counter()
    yield rows()


def count_words(docs: DataFrame) -> DataFrame:
    """Per word of ``text``: ``count`` in the rows that aren't ``held_out``, and ``everywhere``."""
    partial = docs.select("text", "held_out").mapInPandas(_count_words, "word binary, count long, everywhere long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"), F.sum("everywhere").alias("everywhere"))


def fit_pieces(counts: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Refine piece weights on distinct trained words by expectation maximisation; only sums per piece reach the driver."""
    trained = counts.where((F.col("count") > 0) & (F.length("word") > 0)).select("word")
    shape = pieces.log_weights.shape
    for _ in range(rounds):
        # Plain arrays, so that workers need not have this package.
        shared = counts.sparkSession.sparkContext.broadcast((pieces.keys, pieces.log_weights, pieces.longest))

        def expect(frames, shared=shared):
            expected, known = np.zeros(shape), Pieces(*shared.value)
            for frame in frames:
                expected += expected_counts(list(map(bytes, frame["word"])), known)
            flat = expected.ravel()
            used = np.flatnonzero(flat > 0)
            yield pd.DataFrame({"piece": used, "expected": flat[used]})

        sums = trained.mapInPandas(expect, "piece int, expected double").groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        expected = np.exp(pieces.log_weights)  # one word's worth of the former weights keeps every piece possible
        expected.reshape(-1)[sums["piece"]] += sums["expected"]
        pieces = Pieces(pieces.keys, _logs(expected / expected.sum(axis=(1, 2), keepdims=True)), pieces.longest)
    return pieces


def token_shares(tokens: int, words: int, ends: int, once: int, twice: int) -> tuple[float, float, float, float]:
    """How the probability of a token is dealt out: discount of a word's count, what counts are divided by, share of the lattice, share of the end.

    ``words`` are the distinct ones seen in training, ``ends`` its texts. The
    lattice has what the discounts leave. It makes words only, so the end,
    seen once more than it was, goes by its count alone.
    """
    discount = (once + 1) / (once + 2 * twice + 2)
    whole = tokens + 2
    return discount, whole, (discount * words + 1) / whole, (ends + 1) / whole


def score_texts(docs: DataFrame, model_file: str, rounds: int = ROUNDS) -> DataFrame:
    """Score ``doc_id, text, held_out`` by models learnt from the rows that aren't held out.

    Returns, for each row, ``doc_id, held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10, smoothed word unigrams) and ``score`` (log10, the
    lattice). Null texts count as empty. Rows are scored one by one, whatever their ids.
    Rare words are matched by 64-bit hash.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = checkpointed(count_words(docs))
    times = {n: F.sum(F.when(F.col("count") == n, 1)) for n in (1, 2)}
    ends = F.sum(F.when(F.length("word") == 0, F.col("count")))
    sums = counts.agg(F.sum("count"), F.sum(F.when(F.col("count") > 0, 1)), F.sum("everywhere"), times[1], times[2], ends).first()
    tokens, types, everywhere, once, twice, ends = (int(x or 0) for x in sums)
    discount, divisor, cut_share, end_share = token_shares(tokens, types - (ends > 0), ends, once, twice)
    pieces = fit_pieces(counts, load_pieces(model_file), rounds)
    shared = docs.sparkSession.sparkContext.broadcast((pieces.keys, pieces.log_weights, pieces.longest))

    def weigh(frames):
        known = Pieces(*shared.value)
        for frame in frames:
            words, seen = list(map(bytes, frame["word"])), frame["count"].to_numpy(float)
            cut = np.log(cut_share) + word_log_probabilities(words, known)
            whole = np.log(np.maximum(seen - discount, 1e-300) / divisor)
            scores = np.where([word == END for word in words], np.log(end_share), np.logaddexp(whole, cut))
            base = np.log10((seen + 0.1) / (tokens + 0.1 * (types + 1)))
            yield frame.assign(known=(seen > 0).astype(float), base=base, score=scores / np.log(10))

    weighed = checkpointed(counts.mapInPandas(weigh, "word binary, count long, everywhere long, known double, base double, score double"))
    frequent = F.col("everywhere") >= FREQUENT_SHARE * everywhere
    table = weighed.where(frequent).select("word", "known", "base", "score").toPandas()
    by_word = {bytes(w): i for i, w in enumerate(table["word"])}
    common = docs.sparkSession.sparkContext.broadcast((by_word, table[["known", "base", "score"]].to_numpy(float)))

    def score(frames):
        """One row of sums per text over its frequent words, and one per text and rarer word, to be joined."""
        names = ["row", "doc_id", "key", "times", "held_out", "n_tokens", "known", "base", "score"]
        index, weights = common.value
        for frame in frames:
            sums, rare = [], []
            for row, doc_id, text, out in frame[["row", "doc_id", "text", "held_out"]].itertuples(index=False, name=None):
                words = lower_words(text)
                words.append(END)
                found = list(map(index.get, words))
                at = np.array([i for i in found if i is not None], np.int64)
                sums.append((row, doc_id, xxhash.xxh64_intdigest(str(row)) - 2**63, 0.0, out, len(words), *weights[at].sum(axis=0)))
                if len(at) < len(words):
                    for word, n in Counter(w for w, i in zip(words, found) if i is None).items():
                        rare.append((row, xxhash.xxh64_intdigest(word, 42), n))
            yield pd.DataFrame(sums, columns=names)
            for at in range(0, len(rare), 100_000):
                part = pd.DataFrame(rare[at : at + 100_000], columns=["row", "key", "times"])
                part["key"] = part["key"].to_numpy(np.uint64).view(np.int64)
                yield part.reindex(columns=names).astype({"doc_id": object, "held_out": object})

    keyed = docs.withColumn("row", F.monotonically_increasing_id())
    parts = keyed.mapInPandas(score, "row long, doc_id string, key long, times double, held_out boolean, n_tokens long, known double, base double, score double")
    rarer = weighed.where(~frequent).select(F.xxhash64("word").alias("key"), *(F.col(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    joined = parts.join(rarer, "key", "left")
    total = {c: F.sum(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)) + F.col("times") * F.coalesce(f"rare_{c}", F.lit(0.0))) for c in ("known", "base", "score")}
    scored = joined.groupBy("row").agg(
        F.max("doc_id").cast(kind).alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.round(total["known"]).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"),
        total["score"].alias("score"),
    )
    return scored.drop("row")


def document_log_probability(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document; a tenth of the ids is held out from training."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = documents(spark, tables_dir).select("doc_id", "text", held_out("doc_id", 10).alias("held_out"))
    return score_texts(docs, os.path.join(folder, "piece_bpe_32k.model"))
