"""MinHash near-duplicate detection with sequential Bayesian verification.

Documents with equal shingle sets are collapsed first. Bands of MinHash values
then bring similar documents together; documents that a chain of shared bands
connects form a group, and only groups see their texts again. Within a group
signatures are compared batch by batch, a pair is dropped as soon as the
posterior probability that it is similar enough falls below the miss
probability, and the survivors are confirmed on their full shingle sets. Pairs
that are already in one component need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text import as_bytes, cut_lineage, run_hashes
from tillroll.sources.tables import read_parquet_table

SHINGLE = 5
# At a similarity of 0.8 one of 21 bands of 6 agrees with probability 0.998, at 0.85 with 0.99995.
BANDS, ROWS = 21, 6
BATCH = 18
MISS = 1e-4
# Members of a group are compared in pieces of about this many words.
PIECE_WORDS = 4_000_000
# Up to so many member ids (8 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(41).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z lower-cased."""
    return np.unique(run_hashes(text.lower().split(), SHINGLE)) if text else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _multipliers()).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for row in sig.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def needed_matches(similarity: float, miss: float = MISS) -> dict[int, int]:
    """For n compared hashes, the fewest matches that keep a pair.

    With a uniform prior the similarity after m of n matches is Beta(m + 1, n - m + 1),
    which exceeds s with the probability that a binomial(n + 1, s) is at most m.
    """
    needed = {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and band keys; the last two NULL without words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in as_bytes(batch.column("text")):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def link_group(ids: np.ndarray, pieces: np.ndarray, texts: list[bytes], percent: int) -> np.ndarray:
    """Component (smallest id) of each document of one group.

    Documents of different pieces are compared, or all if there is one piece.
    """
    needed = needed_matches(percent / 100)
    sets = [shingle_set(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    sigs = np.array([signature(s) for s in sets])
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    held = np.zeros(dense.max() + 1, bool)
    component = ids.copy()
    single = len(np.unique(pieces)) == 1
    for i in range(len(ids) - 1):
        j = np.arange(i + 1, len(ids))
        low, high = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
        j = j[(component[j] != component[i]) & (100 * low >= percent * high) & (single | (pieces[j] != pieces[i]))]
        matches = np.zeros(len(j), np.int64)
        for n, least in needed.items():
            matches += (sigs[j, n - BATCH:n] == sigs[i, n - BATCH:n]).sum(axis=1)
            j, matches = j[matches >= least], matches[matches >= least]
        if not len(j):
            continue
        own = dense[ends[i] - sizes[i]:ends[i]]
        held[own] = True
        common = np.array([np.count_nonzero(held[dense[ends[k] - sizes[k]:ends[k]]]) for k in j])
        held[own] = False
        j = j[100 * common >= percent * (sizes[i] + sizes[j] - common)]
        if len(j):
            joined = np.unique(np.append(component[j], component[i]))
            component[np.isin(component, joined)] = joined[0]
    return component


def _link_members(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) for each member (``doc_id``, ``text``, ``piece``) of a group and pair of pieces (``cell``)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "piece")),
                               as_bytes(batch.column("text")))

        for _, cell in groupby(all_rows(), lambda r: r[0]):
            _, ids, pieces, texts = zip(*cell)
            ids = np.array(ids, np.int64)
            found = link_group(ids, np.array(pieces), texts, percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["a", "b"])

    return (members.repartition("cell").sortWithinPartitions("cell", "doc_id")
            .select("cell", "doc_id", "piece", "text").mapInArrow(rows, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (unique) and ``text``; the shingles are the distinct
    runs of five words, or the whole text if it has fewer. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links, itself
    included) and kept (whether the document is its component's first). NULL texts,
    texts without words and rows without a doc_id are linked with nothing. A similar pair is missed with
    a probability of about the miss probability and never linked wrongly.
    """
    found = cut_lineage(sketches(docs).withColumn("set_key", F.when(F.col("doc_id").isNotNull(), F.col("set_key"))))
    firsts = cut_lineage(found.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")))
    entries = firsts.select("first", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(entries.join(shared, "band").select(F.col("first").alias("a"), "b"))

    # A group of many words is cut into pieces and every pair of pieces compared on its own.
    groups = cut_lineage(groups.join(firsts.select(F.col("first").alias("node"), "n_shingles"), "node"))
    pieces = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PIECE_WORDS).alias("pieces"))
    members = (groups.join(pieces, "component")
               .withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")))
               .select(F.col("node").alias("doc_id"), "component", "piece", "pieces"))
    few = groups.count() <= BROADCAST_ROWS
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(members) if few else members, "doc_id")
             .withColumn("other", other)
             .withColumn("cell", F.concat_ws("/", "component", F.least("piece", "other"), F.greatest("piece", "other"))))
    links = cut_lineage(_link_members(texts, percent))
    if pieces.where("pieces > 1").head(1):
        links = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))

    components = (firsts.join(links.where("a <> b").withColumnRenamed("a", "first"), "first", "left")
                  .select("set_key", F.coalesce("b", "first").alias("component_id")))
    return (found.join(components, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` whose shingle sets agree to at least 85%."""
    return near_duplicates(read_parquet_table(spark, tables_dir, "documents"), percent=85)


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates of an earlier document, with all their columns.

    Rows that repeat both doc_id and text stay once; otherwise rows without a
    doc_id all stay.
    """
    found = near_duplicates(docs, percent)
    kept = docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1").head(1)
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept
