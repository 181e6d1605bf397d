"""Byte-pair encoding of texts through a minimal acyclic lexicon, and decoding.

The corpus's frequent words and their token ids are compiled into an acyclic
automaton whose states share suffixes. Each state knows how many words leave
it, so a walk along a word gives the word's number, and the number its ids.
Tasks map the automaton's file into memory. Words that it lacks are merged by
the tokenizer's own rules, so the ids are exact for every text.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from gaugeflow.llm.common import documents, kept_in_worker, open_filesystem, shared_folder

# Words of at least this share of some task's words can enter the lexicon, of which the most frequent stay.
LEAST_SHARE = 1 / 50_000
LEXICON_WORDS = 50_000
_WORDS_HELD = 100_000
_FREQUENT_HELD = 50_000
_TEXTS_AT_ONCE = 500
_COUNTED_AT_ONCE = 5_000_000
# Characters that Python's split takes for white space and the tokenizer doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
# Signs that often follow a word; the tokenizer always parts them from it.
_SIGNS = ".,;:!?"
_MERGED_AT_ONCE = 10_000
_HEADER = "<4q"


def build_lexicon(entries: list[tuple[bytes, bytes]]) -> bytes:
    """Compile (word, packed ids) into one block of bytes; words are distinct and not empty.

    Sorted words are added one by one; the states that a new word leaves behind
    are merged with equal ones, so the automaton is always minimal.
    """
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []
    open_states: list[list] = [[False, []]]  # final?, [(label, state)]

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            key = (final, tuple(arcs))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            parent = open_states[-1][1]
            parent[-1] = (parent[-1][0], register[key])

    before = b""
    for word, _ in entries:
        shared = len(os.path.commonprefix([before, word]))
        close(shared)
        for letter in word[shared:]:
            open_states[-1][1].append((letter, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        before = word
    close(0)
    states.append((False, tuple(open_states[0][1])))

    words_below: list[int] = []
    for final, arcs in states:
        words_below.append(int(final) + sum(words_below[target] for _, target in arcs))
    labels, first_arc, targets, skipped = bytearray(), [0], [], []
    for final, arcs in states:
        passed = int(final)
        for letter, target in arcs:
            labels.append(letter)
            targets.append(target)
            skipped.append(passed)
            passed += words_below[target]
        first_arc.append(len(labels))
    finals = bytes(int(final) for final, _ in states)
    offsets = np.cumsum([0, *(len(ids) for _, ids in entries)], dtype="<u4").tobytes()
    numbers = np.array([*first_arc, *targets, *skipped], "<u4").tobytes()
    ids = b"".join(ids for _, ids in entries)
    return struct.pack(_HEADER, len(states), len(labels), len(entries), len(ids)) + numbers + offsets + ids + labels + finals


class Lexicon:
    """Looks words up in a compiled block, usually a memory-mapped file."""

    def __init__(self, block) -> None:
        self._block = block
        states, arcs, words, id_bytes = struct.unpack_from(_HEADER, block)
        at = struct.calcsize(_HEADER)

        def numbers(count: int, kind: str = "<u4") -> np.ndarray:
            nonlocal at
            found = np.frombuffer(block, kind, count, at)
            at += found.nbytes
            return found

        first_arc, self._targets, self._skipped = numbers(states + 1), numbers(arcs), numbers(arcs)
        self._offsets = numbers(words + 1)
        self._ids = at
        at += id_bytes
        labels, self._finals = numbers(arcs, "u1"), numbers(states, "u1")
        self._root = states - 1
        # Arcs lie in order of state and letter, so both together find an arc. No state has the last one.
        self._arcs = np.append(np.repeat(np.arange(states), np.diff(first_arc)) << 8 | labels, states << 8)

    def find_all(self, words: list[bytes]) -> list[bytes | None]:
        """Packed ids of each word, or None if the lexicon lacks it. All words are walked at once, letter by letter."""
        lengths = np.array([len(word) for word in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        states, numbers = np.full(len(words), self._root), np.zeros(len(words), np.int64)
        walking, depth = np.flatnonzero(lengths), 0
        while len(walking):
            wanted = states[walking] << 8 | letters[starts[walking] + depth]
            arcs = np.searchsorted(self._arcs, wanted)
            fits = self._arcs[arcs] == wanted
            states[walking[~fits]] = -1
            walking, arcs = walking[fits], arcs[fits]
            numbers[walking] += self._skipped[arcs]
            states[walking] = self._targets[arcs]
            depth += 1
            walking = walking[lengths[walking] > depth]
        found = np.flatnonzero((states >= 0) & (self._finals[states] == 1))
        ids: list[bytes | None] = [None] * len(words)
        firsts, ends = (self._ids + self._offsets[numbers[found] + i].astype(np.int64) for i in (0, 1))
        for i, first, end in zip(found.tolist(), firsts.tolist(), ends.tolist()):
            ids[i] = self._block[first:end]
        return ids

    def find(self, word: bytes) -> bytes | None:
        """Packed ids of a word, or None if the lexicon lacks it."""
        return self.find_all([word])[0]


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_word(word: str) -> tuple[str | None, str]:
    """A plain word as its stem, letters in lower case, and the sign behind it; the stem of others is None."""
    stem, sign = (word[:-1], word[-1]) if word[-1] in _SIGNS else (word, "")
    # A capital sigma is lowered by its place in the word here, and always alike by tokenizers.
    if not stem.isalpha() or "\u03a3" in stem:
        return None, ""
    stem = stem.lower()
    return (stem, sign) if stem.isalpha() else (None, "")


def word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """For each token id, whether it ends a word."""
    suffix = tokenizer.model.end_of_word_suffix
    if not suffix:
        raise ValueError("only tokenizers that mark the ends of words are supported")
    return np.array([(tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(tokenizer.get_vocab_size())])


def merge_words(tokenizer: Tokenizer, stems: list[str], ends: np.ndarray) -> list[bytes]:
    """Packed ids of each stem by the tokenizer's merges, applied to all of them in one text."""
    ids = np.array(tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
    stops = (np.flatnonzero(ends[ids]) + 1) * 4
    packed = ids.tobytes()
    return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]


class TextEncoder:
    """Encodes texts word by word; the ids of words met lately are kept, up to a fixed number, those of the lexicon's words the longest."""

    def __init__(self, tokenizer_json: str, lexicon: Lexicon) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._lexicon = lexicon
        self._known: dict[str, bytes] = {}
        self._frequent: dict[str, bytes] = {}
        self._ends = word_ends(self._tokenizer)
        self._signs = {"": b""} | {x: _pack(self._tokenizer.encode(x, add_special_tokens=False).ids) for x in _SIGNS}
        added = json.loads(tokenizer_json)["added_tokens"]
        self._special = {x["content"]: _pack([x["id"]]) for x in added}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if added else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null texts have none."""
        if len(self._known) > _WORDS_HELD:
            self._known = self._frequent.copy()
        split = [self._split(text or "") for text in texts]
        self._learn({word for words in split if words is not None for word in words if word not in self._known})
        known = self._known.__getitem__
        return [
            _pack(self._tokenizer.encode(text, add_special_tokens=False).ids) if words is None else b"".join(map(known, words))
            for text, words in zip(texts, split)
        ]

    def _split(self, text: str) -> list[str] | None:
        """Words and special tokens of a text, or None if it has to be encoded in one piece."""
        if _NOT_SPACE.search(text):
            return None
        if self._specials is None or not any(x in text for x in self._special):
            return text.split()
        self._known.update(self._special)
        return [word for part in self._specials.split(text) for word in ([part] if part in self._special else part.split())]

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words: of plain ones by their stem, of all others in one piece."""
        stems: dict[str, bytes] = {}
        plain, odd = [], []
        for word in words:
            stem, sign = split_word(word)
            if stem is None:
                odd.append(word)
            else:
                plain.append((word, stem, sign))
                stems[stem] = b""
        found = self._lexicon.find_all([stem.encode() for stem in stems])
        frequent = {stem: ids for stem, ids in zip(stems, found) if ids is not None}
        unseen = [stem for stem in stems if stem not in frequent]
        stems.update(frequent)
        for at in range(0, len(unseen), _MERGED_AT_ONCE):
            part = unseen[at : at + _MERGED_AT_ONCE]
            stems.update(zip(part, merge_words(self._tokenizer, part, self._ends)))
        for word, stem, sign in plain:
            self._known[word] = stems[stem] + self._signs[sign]
            if stem in frequent and len(self._frequent) < _FREQUENT_HELD:
                self._frequent[word] = self._known[word]
        for at in range(0, len(odd), _MERGED_AT_ONCE):
            part = odd[at : at + _MERGED_AT_ONCE]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._known[word] = _pack(found.ids)


class TextDecoder:
    """Turns ids back into text: their tokens, joined as the tokenizer's format without a decoder asks."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        if json.loads(tokenizer_json)["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder are supported")
        self._tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def frequent_words(docs: DataFrame, least_share: float = LEAST_SHARE, most: int = LEXICON_WORDS) -> list[str]:
    """The corpus's frequent words: every task hands on only words of a least share, so results are bounded."""

    def count(frames):
        words: Counter[str] = Counter()
        total = 0

        def heavy():
            found = [(w, n) for w, n in words.items() if n >= max(2, least_share * total) and len(w) <= 64]
            return pd.DataFrame(found, columns=["word", "times"])

        for frame in frames:
            for text in frame["text"].dropna():
                found = text.split()
                total += len(found)
                words.update(found)
            if total > _COUNTED_AT_ONCE:
                yield heavy()
                words, total = Counter(), 0
        yield heavy()

    counted = docs.select("text").mapInPandas(count, "word string, times long")
    top = counted.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(most)
    return [x["word"] for x in top.collect()]


def publish_lexicon(docs: DataFrame, tokenizer_json: str) -> str:
    """Compile the corpus's lexicon and hand its file to all executors; returns the file's name."""
    tokenizer = load_tokenizer(tokenizer_json)
    stems = sorted({stem for stem, _ in map(split_word, frequent_words(docs)) if stem})
    found = merge_words(tokenizer, stems, word_ends(tokenizer)) if stems else []
    block = build_lexicon([(stem.encode(), ids) for stem, ids in zip(stems, found)])
    spark = docs.sparkSession
    path = shared_folder(spark, "lexicon") + ".bin"
    files, inner = open_filesystem(path)
    files.create_dir(os.path.dirname(inner), recursive=True)
    with files.open_output_stream(inner) as out:
        out.write(block)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _load_encoder(lexicon_file: str, tokenizer_json: str) -> TextEncoder:
    with open(SparkFiles.get(lexicon_file), "rb") as file:
        lexicon = Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    return TextEncoder(tokenizer_json, lexicon)


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``: each whole text's ids as packed little-endian unsigned 32-bit integers.

    With ``decoded``, also add the text that the ids stand for, by the same
    worker. Null and empty texts have no ids and an empty text. Columns of
    these names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    lexicon = publish_lexicon(docs, tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def coders() -> tuple[TextEncoder, TextDecoder | None]:
        return _load_encoder(lexicon, shared.value), TextDecoder(shared.value) if decoded else None

    added = ["token_ids", "decoded"] if decoded else ["token_ids"]
    others = docs.drop(*added)
    names = [*others.columns, *added]
    text = names.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder, decoder = kept_in_worker(f"{lexicon} {decoded}", coders)
            # Few texts at once, so that a worker never holds the ids and decoded texts of a whole batch.
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                ids = encoder.encode(part.column(text).to_pylist())
                found = [pa.array(ids, pa.binary())]
                if decoder:
                    found.append(pa.array([decoder.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names)

    kinds = {"token_ids": T.BinaryType(), "decoded": T.StringType()}
    schema = T.StructType([*others.schema.fields, *(T.StructField(name, kinds[name]) for name in added)])
    return others.mapInArrow(encode, schema).select(*dict.fromkeys([*docs.columns, *added]))


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = TextDecoder(shared.value)
        for ids in batches:
            yield pd.Series([decoder.decode(x or b"") for x in ids], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded texts."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), file, decoded=True)
    return both.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
