"""Words of a text, in Spark expressions and in Python tasks, and lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text that ``text_pieces`` puts into one batch, unless a single text is longer.
PIECE_BYTES = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words of a text as BIGINT; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(column) -> list[bytes | None]:
    """An Arrow string column as UTF-8 byte strings.

    ``bytes.split()`` then gives exactly the words defined above and
    ``bytes.lower()`` changes A-Z only.
    """
    return column.cast("binary").to_pylist()


def text_pieces(batches: Iterator[pa.RecordBatch], most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that begin anew after every ``most`` bytes of ``text``.

    What a task derives from one batch, often many times the text, then stays small.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as ``row``, a struct of all its columns, beside ``text``.

    A verdict computed beside ``row`` filters the rows themselves: no join by id,
    so rows with a NULL or repeated id and columns of any name come through.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, the same in every process.

    Fewer words are one run; no words give no run.
    """
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    runs = hashes[:n] + np.uint64(width)
    for k in range(1, width):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[k:k + n]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    return runs


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder.

    Later jobs then neither recompute the input nor depend on an executor's
    disk.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
