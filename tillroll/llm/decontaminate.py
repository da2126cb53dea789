"""Benchmark decontamination: find windows of benchmark items inside documents.

An item is cut into windows of consecutive words. A document holds a window only
if it holds the window's rarest word, so each window is filed under that one word
(the prefix of a set whose containment must be complete). Documents hand over the
places of filed words with the words around them; these are joined with the windows.
The word's place in the window fixes where the window would have to start, and the
window's words are then compared with the document's.

What the tasks know of the windows has a fixed size however large the benchmark is:
a bitmap of the hashes of filed words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tillroll.llm.text import as_bytes, cut_lineage
from tillroll.sources.tables import read_parquet_table

# Word counts are kept for so many hash values, and filed words in a bitmap of so many bits (16 MB).
COUNTERS, BITS = 1 << 16, 1 << 27
# Words are runs of ASCII letters and digits and of all other non-ASCII characters.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased and all ASCII punctuation as separators."""
    return text.translate(PLAIN).split() if text else []


def item_windows(items: DataFrame, width: int = 10) -> DataFrame:
    """Distinct windows of ``items`` (``item_id``, ``text``): words and the ids holding them.

    An item of fewer than ``width`` words, but not none, is one window.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(batch.column("item_id").to_pylist(), as_bytes(batch.column("text"))):
                words = plain_words(text)
                found = {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else ()
                ids += [item] * len(found)
                windows += [w.decode() for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.string())],
                                             ["item_id", "window"])

    cut = items.select(F.col("item_id").cast("string"), "text").mapInArrow(rows, "item_id string, window string")
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The values that Spark's ``xxhash64`` gives for words."""
    return np.fromiter(map(xxh64_intdigest, words, repeat(42)), np.uint64, len(words))


def word_frequency(docs: DataFrame) -> DataFrame:
    """How often words occur in the documents, by their hash modulo ``COUNTERS``: ``counter`` and ``n``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                counts += np.bincount((word_hashes(plain_words(text)) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["counter", "n"])

    return docs.select("text").mapInArrow(rows, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))


def filed_windows(windows: DataFrame, frequency: DataFrame) -> DataFrame:
    """``windows`` as word arrays under the hash ``filed`` of their rarest word, which stands at ``place`` (from 0)."""
    words = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    key = F.xxhash64("word")
    ranked = (words.withColumn("filed", key).withColumn("counter", F.pmod(key, F.lit(COUNTERS))).join(frequency, "counter", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place", "filed")).alias("rarest")))
    return ranked.join(windows, "window").select(
        "rarest.filed", "rarest.place", F.split("window", " ").alias("words"), "item_ids")


def bitmap(filed: DataFrame) -> np.ndarray:
    """``BITS`` bits as bytes, set for the hashes ``filed`` modulo ``BITS``."""
    bit = F.pmod("filed", F.lit(BITS)) + 1
    parts = filed.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    whole = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        size = len(row["bits"])
        whole[(row["part"] - 1) * size:row["part"] * size] = np.frombuffer(row["bits"], np.uint8)
    return whole


def _candidates(docs: DataFrame, filed: DataFrame, width: int, carried: str) -> DataFrame:
    """``carried``, n_words and ``places`` of every row: filed words of its text with up to ``width`` - 1 words on both sides."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(filed))
    place = pa.struct([("filed", pa.int64()), ("at", pa.int32()), ("start", pa.int64()), ("around", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = [], []
            for text in as_bytes(batch.column("text")):
                words = plain_words(text)
                hashes = word_hashes(words)
                bit = hashes % np.uint64(BITS)
                found = np.flatnonzero(bits.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                n_words.append(len(words))
                places.append([{"filed": int(hashes[i].astype(np.int64)), "at": i - max(0, i - width + 1),
                                "start": max(0, i - width + 1), "around": b" ".join(words[max(0, i - width + 1):i + width]).decode()}
                               for i in found.tolist()])
            yield pa.RecordBatch.from_arrays([batch.column(carried), pa.array(n_words, pa.int64()),
                                              pa.array(places, pa.list_(place))], [carried, "n_words", "places"])

    found = StructType.fromDDL("n_words long, places array<struct<filed: long, at: int, start: long, around: string>>")
    return docs.select(carried, "text").mapInArrow(rows, StructType([docs.schema[carried], *found]))


def _matches(candidates: DataFrame, filed: DataFrame, key: str) -> DataFrame:
    """``key``, word range [start, end) and item_ids of every window that really stands at a candidate place."""
    places = candidates.select(key, F.explode("places").alias("p")).select(key, "p.*")
    first = F.col("at") - F.col("place")
    there = (first >= 0) & (F.slice(F.split("around", " "), first + 1, F.size("words")) == F.col("words"))
    start = F.col("start") + first
    return places.join(filed, "filed").where(there).select(key, start.alias("start"), (start + F.size("words")).alias("end"),
                                                           "item_ids")


def merged_spans(ranges: DataFrame, key: str) -> DataFrame:
    """For each ``key``, ``spans`` that cover the same positions as its ranges [start, end) without overlaps, in order."""
    order = Window.partitionBy(key).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    return (ranges.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
            .groupBy(key, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Where documents hold benchmark windows.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns one row per document row, whatever its id: doc_id, n_words, spans (merged
    word ranges ``start``, ``end`` covered by windows, in order) and item_ids (distinct,
    sorted as strings). Texts without words have no spans; without items nothing is
    found. A NULL item_id cannot be reported and is left out of item_ids.
    """
    filed = cut_lineage(filed_windows(item_windows(items, width), word_frequency(docs)))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    named = rows.select(F.struct("doc_id", "row").alias("carried"), "text")
    found = cut_lineage(_candidates(named, filed, width, "carried").select("carried.*", "n_words", "places"))
    matches = cut_lineage(_matches(found, filed, "row"))
    items_of = (matches.select("row", F.explode("item_ids").alias("item")).distinct()
                .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    return (found.select("doc_id", "row", "n_words").join(merged_spans(matches, "row"), "row", "left").join(items_of, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


SPANS = "array<struct<start: long, end: long>>"


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``: how many words lie in benchmark windows, and of which items."""
    hits = benchmark_hits(read_parquet_table(spark, tables_dir, "documents"),
                          read_parquet_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns.

    Equal texts hold the same windows, so texts are told apart by their hash, whatever
    the ids of their rows.
    """
    filed = cut_lineage(filed_windows(item_windows(items, width), word_frequency(docs)))
    mark = F.md5("text")
    marked = docs.select(mark.alias("mark"), "text")
    found = cut_lineage(_candidates(marked, filed, width, "mark").where(F.size("places") > 0))
    hit = cut_lineage(_matches(found, filed, "mark").select("mark").distinct())
    return docs.join(hit, mark == hit["mark"], "left_anti")
