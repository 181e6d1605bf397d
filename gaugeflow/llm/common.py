"""Helpers shared by the corpus operators: tables, words, hashes and shared files."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import checkpoint_dir

# ASCII white space, the only characters that separate words.
SPACES = r"[\x20\x09-\x0D]"
NOT_SPACES = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def held_out(doc_id: str | Column, folds: int) -> Column:
    """True for the fold of documents kept away from training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == 0


def word_count(text: Column) -> Column:
    """Number of words, counted as starts of words; null texts have none."""
    starts = F.regexp_count(text, F.lit(rf"(?<!{NOT_SPACES}){NOT_SPACES}"))
    return F.coalesce(starts, F.lit(0)).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, A-Z in lower case. ``bytes.split`` parts at ASCII white space only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def kept_in_worker(key: str, make: Callable):
    """What ``make`` returns, made once for each Python worker.

    Functions travel to workers by value, so what their modules hold ends with a task; this outlives it.
    """
    held = vars(sys).setdefault("_corpus_objects", {})
    if key not in held:
        held.clear()
        held[key] = make()
    return held[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a derived table to the shared checkpoint folder, so that later passes and lost executors don't recompute it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """A derived table as compressed files in the shared checkpoint folder: smaller than a checkpoint, and of a size that joins can plan by."""
    path = shared_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Hand Python workers fewer rows at a time, in tables that are written meanwhile, as their rows are whole texts or sets."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's files under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor can reach, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file://") and path.startswith("file:/") else path)
    return fs.LocalFileSystem(), posixpath.abspath(path)


# A different random number for each byte value, so that spans of similar bytes hash far apart.
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORDS_AT_ONCE = 100_000
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        length = max(1 << 16, 1 << int(size - 1).bit_length())
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(length, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    A text of fewer words has one hash, of all its words; one of none has none.
    A run's hash is that of its bytes, taken from running sums over the text,
    so the work per word doesn't depend on ``width``. Long texts are taken in
    overlapping pieces.
    """
    if not words:
        return np.empty(0, np.uint64)
    found = []
    for first in range(0, max(1, len(words) - width + 1), _WORDS_AT_ONCE):
        piece = words[first : first + _WORDS_AT_ONCE + width - 1]
        data = np.frombuffer(b" ".join(piece) + b" ", np.uint8)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        run = min(width, len(piece)) - 1
        starts, ends = starts[: len(starts) - run], ends[run:]
        hashes = (sums[ends] - sums[starts]) * down[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        found.append(hashes)
    hashes = np.sort(np.concatenate(found))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often and in whatever loop ``body`` reads it."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]
