"""Quality rules kept as a ledger: one pass measures, policies decide afterwards.

Every document is measured once and every rule evaluated once; the ledger keeps
the measurements and a bit mask of the failed rules. A policy version is a mask
of the rules that reject, so another version, or the effect of leaving one rule
out, needs only bitwise operations on the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.text import as_bytes, run_hashes, whole_rows
from tillroll.sources.tables import read_parquet_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")

SPACES = b" \t\n\x0b\x0c\r"
NOT_CODE_POINTS = SPACES + bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 8

# SQL conditions in bit order; a new rule takes the next bit so that old ledgers stay valid.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "n_upper > n_lower",
    "odd_word_length": "word_chars not between 2 * n_words and 25 * n_words",
}
BASE_RULES = ("few_words", "repeated_passages")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "standard": tuple(RULES),
}


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a run of ``width`` words found at least twice in the list."""
    if len(words) <= width:
        return 0
    runs = run_hashes(words, width)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(runs, again))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; all 0 for NULL."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    no_upper = len(text.translate(None, UPPER))
    return (len(words), len(text.translate(None, NOT_CODE_POINTS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines),
            len(text) - no_upper, len(text) - len(text.translate(None, UPPER.lower())))


def measured(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The column ``carried`` of ``docs`` and the ``MEASURES`` of its ``text``, row by row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measure(t) for t in as_bytes(batch.column("text"))], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(carried), *map(pa.array, values.T)], [carried, *MEASURES])

    docs = docs.select(carried, "text")
    return docs.mapInArrow(rows, StructType([docs.schema[carried], *[StructField(m, LongType()) for m in MEASURES]]))


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def rule_ledger(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The ledger: ``carried``, all measurements and ``failures``, a bit per failed rule.

    Repeated rows are measured one by one. A NULL or empty text has no words and
    fails ``few_words`` only. An empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    return measured(docs, carried).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """Add ``kept``: whether none of the policy's rules failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0)


def rule_effects(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents failing the rule, and those that only this rule rejects.

    The second number is what leaving the rule out of the policy would bring
    back. The ledger is first reduced to one count per distinct mask.
    """
    masks = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    cases = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(rule_mask(names)).cast("long").alias("mask"),
                               F.lit(rule_mask((rule,))).cast("long").alias("bit"))
                      for policy, names in POLICIES.items() for rule in names])
    failed = F.col("failures").bitwiseAND(F.col("case.mask"))
    return (masks.withColumn("case", F.explode(cases)).withColumn("failed", failed)
            .groupBy("case.policy", "case.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("case.bit")) != 0, F.col("n"))), F.lit(0))
                 .alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("case.bit"), F.col("n"))), F.lit(0))
                 .alias("n_only_this_rule")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of ``documents`` with the base rules' and the standard policy's verdicts."""
    ledger = rule_ledger(read_parquet_table(spark, tables_dir, "documents"))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0
    return (apply_policy(ledger).withColumn("base_failed", base)
            .select("doc_id", *MEASURES[:5], "base_failed", "kept", "failures", *MEASURES[5:]))


def keep_good_documents(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns; every row is judged on its own."""
    return apply_policy(rule_ledger(whole_rows(docs), "row"), policy).where("kept").select("row.*")
