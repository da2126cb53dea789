"""Hard-negative mining with exact scores from subset-sum tables.

Vectors are rounded to integers. For every group of eight dimensions an anchor has
a table with the sum of each subset of its eight components. A candidate is kept
as bit planes: for each binary digit, one byte a group that tells which of the
eight components have it. The byte picks the subset's sum from the table, the sums
of a plane are added over the groups, and the planes are added up with shifts. That
gives the exact inner product without a multiplication.

Anchors and candidates are packed into blocks, and every block of anchors meets
every block of candidates in a task of its own. The first pass finds each anchor's
positives, the second the negatives that score nearly as high as each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage

ANCHORS, CANDIDATES = 256, 2048
# Components beyond this would let a score overflow 64 bits.
LARGEST = 1 << 24
LOWEST = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``numbers``, the components times ``scale`` rounded down, one row for each vec_id."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
            .select(F.col("vec_id").cast("long"),
                    F.struct(F.col("label").cast("long").alias("label"), numbers.alias("numbers")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes [digit, group, vector] of the two's complement of vectors of a multiple of eight dimensions."""
    digits = int(np.abs(numbers).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((numbers >> d & 1).astype(bool), axis=1, bitorder="little").T for d in range(digits)])


def subset_sums(numbers: np.ndarray) -> np.ndarray:
    """Table [group, subset, vector]: the sum of the components that the bits of ``subset`` name."""
    groups = numbers.T.reshape(-1, 8, len(numbers))
    sums = np.zeros((len(groups), 256, len(numbers)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [candidate, anchor]; of vectors of different length, the shorter ones count as padded with zeros."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for digit in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, subsets in zip(sums, planes[digit]):
            if digit == len(planes) - 1:  # the sign
                total -= table[subsets]
            else:
                total += table[subsets]
    return total


def best_rows(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each column, earlier rows first among equal ones."""
    columns = np.flatnonzero(allowed.any(axis=0))
    left = np.where(allowed[:, columns], scores[:, columns], LOWEST)
    rows, of = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    every = np.arange(len(columns))
    for _ in range(min(most, len(scores)) if len(columns) else 0):
        row = left.argmax(axis=0)
        there = left[row, every] > LOWEST
        rows.append(row[there])
        of.append(columns[there])
        left[row, every] = LOWEST
    return np.concatenate(rows), np.concatenate(of)


def _packed(vectors: DataFrame, size: int, planes: bool) -> DataFrame:
    """Blocks of up to ``size`` vectors in order of vec_id.

    ``numbers`` holds bit planes or components, ``known`` what the column ``positives``
    of structs (id, score) has for each vector.
    """
    kind = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("size", pa.int32()), ("numbers", pa.binary()),
                      ("depth", pa.int32()), ("known", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size).sort_by("vec_id")
                lists = part.column("numbers")
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                numbers = np.zeros((part.num_rows, -(-max(1, lengths.max()) // 8) * 8), np.int64)
                numbers[np.arange(numbers.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                held = bit_planes(numbers) if planes else numbers
                positives = part.column("positives").to_pylist()
                known = np.full((len(positives), max(map(len, positives)), 2), LOWEST)
                for row, pairs in zip(known, positives):
                    row[:len(pairs)] = [(p["id"], p["score"]) for p in pairs] or row[:0]
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids.tobytes(), "labels": labels.tobytes(), "size": part.num_rows, "numbers": held.tobytes(),
                    "depth": len(held), "known": known.tobytes()}], kind)

    return vectors.select("vec_id", "label", "numbers", "positives").mapInArrow(
        pack, "ids binary, labels binary, size int, numbers binary, depth int, known binary")


@dataclass
class BlockPair:
    """The scores [candidate, anchor] of two blocks, with ids and labels of both sides."""
    scores: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor_ids: np.ndarray
    anchor_labels: np.ndarray
    positives: np.ndarray


def _scored(anchors: DataFrame, candidates: DataFrame, columns: list[str], choose) -> DataFrame:
    """The ``columns`` that ``choose`` takes from the scores of every pair of blocks, batch by batch."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, sums = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["a_numbers"] != of:
                    of = row["a_numbers"]
                    sums = subset_sums(np.frombuffer(of, np.int64).reshape(row["a_size"], -1))
                planes = np.frombuffer(row["numbers"], np.uint8).reshape(row["depth"], -1, row["size"])
                whole = [np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels", "a_known")]
                pair = BlockPair(inner_products(sums, planes), *whole[:4], whole[4].reshape(row["a_size"], -1, 2))
                for found in choose(pair):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], columns)

    # Every side has one row for each block of vectors, not for each vector.
    blocks = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]).crossJoin(candidates)
    return blocks.mapInArrow(score, ", ".join(f"{c} long" for c in columns))


def _highest(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores for each of ``keys`` with their ``rank``, ties by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256) -> DataFrame:
    """Negatives that score nearly as high as each positive of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; the anchors are the rows
    where ``anchor`` holds. Scores are inner products of the components times
    ``scale`` rounded down. An anchor's positives are its ``positives`` highest other
    rows of the same label; a positive's negatives are the ``negatives`` highest rows
    of other labels with a score from ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without a vec_id, label or embedding take no part, nor do those with a
    component that is NULL, not finite or beyond 2**24 / ``scale``. Of rows that
    repeat a vec_id the smallest label and vector counts. Shorter vectors count as
    padded with zeros. Without anchors or candidates there are no rows.
    """
    # Scoring takes long for its bytes, so the vectors are spread over all tasks however few they are.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = cut_lineage(usable_vectors(vectors, scale).repartition(tasks, "vec_id")
                         .withColumn("positives", F.expr("array_repeat(struct(0L AS id, 0L AS score), 0)")))
    candidates = cut_lineage(_packed(usable, CANDIDATES, planes=True))
    anchors = cut_lineage(usable.join(vectors.where(anchor).select(F.col("vec_id").cast("long")), "vec_id", "left_semi"))
    blocks = max(1, -(-anchors.count() // ANCHORS))

    def same_label(pair: BlockPair) -> Iterator[tuple]:
        other = pair.ids[:, None] != pair.anchor_ids
        row, of = best_rows(pair.scores, (pair.labels[:, None] == pair.anchor_labels) & other, positives)
        yield pair.anchor_ids[of], pair.ids[row], pair.scores[row, of]

    near = _highest(_scored(_packed(anchors.repartition(blocks), ANCHORS, planes=False), candidates,
                            ["anchor_id", "found_id", "score"], same_label), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    anchors = cut_lineage(anchors.drop("positives").join(near, "vec_id"))

    def other_label(pair: BlockPair) -> Iterator[tuple]:
        other = pair.labels[:, None] != pair.anchor_labels
        for ids, bounds in pair.positives.transpose(1, 2, 0):
            # An anchor with fewer positives has LOWEST here, and no score is that low.
            bound = np.maximum(bounds, LOWEST // 128)
            within = (low * bound <= 100 * pair.scores) & (100 * pair.scores <= high * bound)
            row, of = best_rows(pair.scores, other & within, negatives)
            yield pair.anchor_ids[of], ids[of], bounds[of], pair.ids[row], pair.scores[row, of]

    hard = _highest(_scored(_packed(anchors.repartition(blocks), ANCHORS, planes=False), candidates,
                            ["anchor_id", "positive_id", "positive_score", "found_id", "score"], other_label),
                    ["anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
