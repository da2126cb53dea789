"""Line dedup: remove lines that many sites share.

A line's spread is the number of distinct sites that hold it. HyperLogLog
sketches per line hash estimate it in one aggregation; only lines whose estimate
lies near the threshold are counted exactly. The threshold falls with the length of
the line: two sites hardly write the same paragraph, but many write the same short
answer. Repeats within one site do not count. A widespread line stays in the
first document that holds it, so that its content is kept once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage, word_count
from tillroll.sources.tables import read_parquet_table

LG_BUCKETS = 12
BLANKS = " \t\r"


@dataclass(frozen=True)
class Spread:
    """How many sites must hold a line of each length in characters for it to count as shared."""
    short_below: int
    short: int
    medium: int
    long_from: int
    long: int

    def sites(self, line: Column) -> Column:
        """Sites needed; NULL for short lines without a letter, such as blank lines, brackets and rules."""
        length = F.length(line)
        return (F.when(length >= self.long_from, self.long).when(length >= self.short_below, self.medium)
                .when(line.rlike(r"\p{L}"), self.short))


def line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def text_lines(docs: DataFrame, spread: Spread) -> DataFrame:
    """doc_id, site, place in the text, key and ``needed`` sites of every line that can count as shared."""
    return (docs.select("doc_id", F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .select("doc_id", "site", "place", line_key(F.col("line")).alias("key"),
                    spread.sites(F.btrim("line", F.lit(BLANKS))).alias("needed"))
            .where(F.col("needed").isNotNull()))


def widespread_lines(lines: DataFrame) -> DataFrame:
    """``key`` and ``first_doc`` of the lines held by at least ``needed`` distinct sites.

    A NULL site counts as no site.
    """
    sketched = cut_lineage(
        lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_BUCKETS)).alias("sites"),
                                 F.min("doc_id").alias("first_doc"), F.min("needed").alias("needed"))
        # Four standard errors and a half site below the threshold a line is surely out.
        .where(F.col("sites") >= F.col("needed") * (1 - 4 * 1.04 / 2 ** (LG_BUCKETS / 2)) - 0.5))
    sure = F.col("sites") > F.col("needed") * (1 + 4 * 1.04 / 2 ** (LG_BUCKETS / 2)) + 0.5
    counted = (lines.join(sketched.where(~sure).select("key"), "key", "left_semi")
               .groupBy("key", "site").agg(F.min("doc_id").alias("first_doc"), F.min("needed").alias("needed"))
               .groupBy("key").agg(F.count("site").alias("sites"), F.min("first_doc").alias("first_doc"),
                                   F.min("needed").alias("needed"))
               .where(F.col("sites") >= F.col("needed")))
    return sketched.where(sure).select("key", "first_doc").unionByName(counted.select("key", "first_doc"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 5, min_chars: int = 20, count_as: str = "n_removed",
                        short_sites: int = 10, long_chars: int = 200, long_sites: int = 2) -> DataFrame:
    """``docs`` with the lines removed that at least ``min_sites`` sites share.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``, the site; other
    columns are kept. Lines shorter than ``min_chars`` characters need ``short_sites``
    sites and a letter, lines from ``long_chars`` on ``long_sites``. A
    widespread line stays wherever it occurs in the document of the smallest
    doc_id that holds it. Adds the number of removed lines as ``count_as``, a name
    that ``docs`` must not have. NULL and empty texts and rows without a doc_id are
    unchanged.
    """
    lines = cut_lineage(text_lines(docs, Spread(min_chars, short_sites, min_sites, long_chars, long_sites)))
    spread = cut_lineage(widespread_lines(lines))
    removed = (lines.join(spread, "key").where("doc_id <> first_doc")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places")))
    # What stands between two removed lines stays. Every line is copied once, however long
    # the text; as an element of an array the split text is made once, too.
    def without_removed(lines: Column) -> Column:
        return F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.size(lines))),
                                    lambda last, following: F.slice(lines, last + 2, following - last - 1)))

    rest = F.flatten(F.transform(F.array(F.split("row.text", "\n")), without_removed))
    new = {"text": F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))}
    return (docs.select(F.struct(*docs.columns).alias("row"), "doc_id").join(removed, "doc_id", "left")
            .select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns],
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias(count_as)))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the lines that many sources, or two for long lines, share."""
    docs = read_parquet_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs)


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` cleaned, with n_chars brought up to date, without documents that lost all their words."""
    cleaned = remove_shared_lines(docs, count_as="_n_removed")
    return (cleaned.where((F.col("_n_removed") == 0) | (word_count(F.col("text")) > 0))
            .withColumn("n_chars", F.when(F.col("_n_removed") == 0, F.col("n_chars"))
                        .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))
