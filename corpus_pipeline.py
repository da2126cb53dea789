"""From raw documents to a training mix, stage by stage.

Every stage takes ``(spark, docs, tables_dir)``, works on all rows the stage
before it kept and returns what it keeps; all but the last return the columns of
``documents``. ``run`` writes each stage's rows as Parquet into the shared folder
that ``spark.checkpoint.dir`` names and reads them back for the next, so a lost
executor costs no more than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import boilerplate_lines, decontaminate, near_duplicates, quality_rules, source_mix
from tillroll.session import new_state_folder
from tillroll.sources.tables import read_parquet_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sources share from all documents but the first."""
    return boilerplate_lines.drop_shared_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, read_parquet_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write out the mix: every document or passage as often as it is taken, with its words as ``taken``."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_state_folder(spark, "corpus-pipeline")
    docs = read_parquet_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
