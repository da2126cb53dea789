"""Token counts: an exact histogram of encoded document lengths answers every context limit.

Documents are encoded once and counted per length. Running sums over the
histogram then give, for any context limit, how many documents fit, how many
tokens remain after truncation and which limit covers which share of documents.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage
from tillroll.sources.tables import read_parquet_table

# How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks ahead from every blank of a run, which overflows the stack on very long ones.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
BLOCK = 1024


class TokenCounter:
    """Counts the tokens of texts for the ranks of one vocabulary."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.texts, self.runs = (tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                                 for pattern in (PATTERN, r"\s+"))

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; 0 for NULL.

        A long run of blanks is one part of the split text, but for its last blank where
        more text follows: that one belongs to the next word or stands alone.
        """
        total, at = 0, 0
        for run in LONG_RUN.finditer(text or ""):
            end = run.end() - (run.end() < len(text))
            total += len(self.texts.encode_ordinary(text[at:run.start()])) + len(self.runs.encode_ordinary(text[run.start():end]))
            at = end
        return total + len(self.texts.encode_ordinary(text[at:])) if text else 0


@cache
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the number of tokens ``length`` of every text; 0 for NULL.

    ``vocabulary`` is the path of a rank file with a base64 token and its rank on
    each line. The driver reads it and sends it to the executors (about 1 MB).
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks.value).count
        for batch in batches:
            lengths = [count(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, length long")


def limit_report(lengths: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for documents with a ``length``.

    Returns one row per length: n_docs of exactly that length, docs_within and
    tokens_within (documents no longer, and their tokens), docs_beyond,
    tokens_kept (all tokens once every document is truncated to the length) and
    share_within. An empty table gives no rows. Running sums are taken within
    blocks of lengths and over the blocks, so no task sees the whole histogram.
    """
    counts = cut_lineage(lengths.groupBy("length").agg(F.count("*").alias("n_docs"))
                         .withColumn("block", F.floor(F.col("length") / BLOCK)))
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"),
                                         F.sum(F.col("length") * F.col("n_docs")).alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select("block", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
                           F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
                           F.sum("docs").over(every).alias("all_docs"))
    upto = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("docs_in", F.sum("n_docs").over(upto))
            .withColumn("tokens_in", F.sum(F.col("length") * F.col("n_docs")).over(upto))
            .join(blocks, "block")
            .withColumn("docs_within", F.col("docs_before") + F.col("docs_in"))
            .withColumn("tokens_within", F.col("tokens_before") + F.col("tokens_in"))
            .withColumn("docs_beyond", F.col("all_docs") - F.col("docs_within"))
            .select("length", "n_docs", "docs_within", "tokens_within", "docs_beyond",
                    (F.col("tokens_within") + F.col("length") * F.col("docs_beyond")).alias("tokens_kept"),
                    (F.col("docs_within") / F.col("all_docs")).alias("share_within")))


def length_quantiles(report: DataFrame, shares: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """For each share, the smallest length that at least so many documents do not exceed."""
    return (report.withColumn("share", F.explode(F.array(*map(F.lit, shares)))).where("share_within >= share")
            .groupBy("share").agg(F.min("length").alias("length")))


def document_length_report(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The limit report of all ``documents``; the default vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return limit_report(token_counts(read_parquet_table(spark, tables_dir, "documents"), vocabulary))
