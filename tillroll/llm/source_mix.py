"""Mixing sources to target weights by Sainte-Laguë apportionment of equal word blocks.

Each source gets a target number of words. Whole passes over the source are
taken first; what is left of the target is handed out in blocks of equally many
words, to sources and then to the shards of each source, always to the highest
quotient votes / (2 * seats + 1). A shard lays its documents end to end in a
seeded order and takes its quota of blocks in a row from a seeded start, going on at
its beginning after its end, so that few documents are cut.
The mixed corpus holds exactly these words: a row for every whole pass over a
document and one for every passage cut out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import BLANK, WORD, cut_lineage, word_count
from tillroll.session import new_state_folder
from tillroll.sources.tables import read_parquet_table


# Columns that the mix adds.
ADDED = ("source_size", "target", "taken", "whole", "passages")
# Up to so many sources (a few MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Target words per source: shares by weight, held at ``most_repeats`` times the source.

    ``sizes`` has one row per ``source`` (NULL is a source) with ``source_size``.
    Sources in code-point order, NULL last, take ``weights`` in turn. What a full
    source cannot take is shared among the others by weight until none is above
    its limit. Adds ``target`` (DOUBLE). The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    ranked = (sizes.withColumn("weight", weight).withColumn("limit", most_repeats * F.col("source_size"))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    # Sources fill up in order of limit / weight. The level is what each unit of
    # weight gets once all sources before this one are full.
    every = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(onward))
    full = F.col("level") >= F.col("full_at")
    return (levelled.withColumn("full", full)
            .withColumn("share", F.max(F.when(~F.col("full"), F.col("level"))).over(every) * F.col("weight"))
            .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("share")).cast("double"))
            .select("source", "source_size", "target"))


def highest_quotients(parties: DataFrame, votes: str, seats: Column, keys: list[str], within: list[str]) -> DataFrame:
    """Sainte-Laguë: ``parties`` with their ``seats`` out of ``seats`` per group of ``within``.

    A party's result lies within half a seat per party of its exact share, scaled
    by its part of the votes; only the quotients in that range are ranked, about
    four per party, and all seats below it are certain. Ties go to the lower key.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) / F.sum(votes).over(group)
    reach = 1 + F.ceil(share * F.count("*").over(group) / 2)
    ranged = (parties.withColumn("_seats", seats.cast("long"))
              .withColumn("_share", F.coalesce(share, F.lit(0.0))).withColumn("_reach", F.coalesce(reach, F.lit(1)))
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_share") * F.col("_seats")) - F.col("_reach")))
              .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group)))
    seat = F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 2 * F.col("_reach") + 1))
    order = Window.partitionBy(*within).orderBy(F.desc("_quotient"), *[F.col(k).asc_nulls_last() for k in keys])
    won = (ranged.where(F.col(votes) > 0).select(*within, *[k for k in keys if k not in within], "_sure", "_open", votes,
                                                 seat.alias("_seat"))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
           .withColumn("_won", (F.row_number().over(order) <= F.col("_open")).cast("long")))
    return won.groupBy(*dict.fromkeys([*within, *keys])).agg((F.first("_sure") + F.sum("_won")).alias("seats"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total_share: float = 1.5,
                most_repeats: float = 2.0, block_words: int = 64, shard_words: int = 1_000_000,
                seed: int = 17, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Which words the mix takes of every document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); other columns are
    kept unless they bear the name of an added one. Adds source_size, target, taken, whole and passages. ``whole`` is how
    often the full document is taken and ``passages`` what is taken besides, from
    one further pass: ``first`` (counted from 0) and ``words`` of each run of chosen
    blocks. ``taken`` is the sum of both in words, at most
    ``ceil(target / source_size)`` times the size. Documents are laid out by a hash
    of the columns ``order``; where these tell all rows apart, the same rows and
    seed give the same result under any partitioning. A document without words
    gives 0; an empty table gives no rows.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size", *ADDED)]
    # Sources are joined by a key that is never NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    # Other columns travel in one of their own, where their names clash with none.
    docs = docs.select("doc_id", "source", "size", F.struct(F.lit(0), *others).alias("others"), key.alias("skey"),
                       F.struct(*order).alias("order"))
    sizes = docs.groupBy("skey", "source").agg(F.sum("size").alias("source_size"))
    plan = (source_targets(sizes, weights, total_share, most_repeats)
            .withColumn("skey", key)
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumn("shards", F.ceil(F.col("source_size") / shard_words) + 1)
            .withColumn("everyone", F.lit(0)))
    blocks = F.round(F.sum("rest").over(Window.partitionBy("everyone")) / block_words)
    quotas = highest_quotients(plan, "rest", blocks, ["skey"], ["everyone"]).withColumnRenamed("seats", "source_blocks")
    plan = cut_lineage(plan.join(quotas.drop("everyone"), "skey", "left")
                       .select("skey", "source_size", "target", "passes", "shards",
                               F.coalesce("source_blocks", F.lit(0)).alias("source_blocks")))

    # Documents stay where they are unless there are very many sources.
    placed = (docs.join(F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan, "skey")
              .withColumn("shard", F.pmod(F.xxhash64("order", F.lit(seed)), F.col("shards"))))
    shard = Window.partitionBy("skey", "shard")
    laid = shard.orderBy(F.xxhash64("order", F.lit(seed + 1)), "order", "size")
    placed = (placed.withColumn("end", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start", F.col("end") - F.col("size")))
    shards = placed.groupBy("skey", "shard").agg(F.sum("size").alias("shard_size"),
                                                 F.first("source_blocks").alias("source_blocks"))
    shard_quotas = highest_quotients(shards, "shard_size", F.col("source_blocks"), ["skey", "shard"], ["skey"])
    quota = (shards.join(shard_quotas, ["skey", "shard"])
             .select("skey", "shard", F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1)).alias("blocks"), "seats"))

    # Of a shard's blocks 0..n-1, `seats` in a row are taken from block `phase` on, after the last the first.
    phase = F.pmod(F.xxhash64("skey", "shard", F.lit(seed + 2)), F.col("blocks"))

    def chosen_before(block: Column) -> Column:
        end = F.col("phase") + F.col("seats")
        return F.greatest(F.least(block, end) - F.col("phase"), F.lit(0)) + F.greatest(F.least(block, end - F.col("blocks")), F.lit(0))

    def chosen_words(upto: Column) -> Column:
        block = F.floor(upto / block_words)
        return (chosen_before(block) * block_words
                + (chosen_before(block + 1) - chosen_before(block)) * (upto - block * block_words))

    def chosen(block: Column) -> Column:
        return chosen_before(block + 1) > chosen_before(block)

    def passage(first: Column, last: Column) -> Column:
        start = F.greatest(first * block_words, F.col("start"))
        return F.struct((start - F.col("start")).cast("long").alias("first"),
                        (F.least((last + 1) * block_words, F.col("end")) - start).cast("long").alias("words"))

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    blocks = F.when((F.col("size") > 0) & (F.col("seats") > 0), F.sequence(first, last))
    runs = F.zip_with(F.filter(blocks, lambda b: chosen(b) & ((b == first) | ~chosen(b - 1))),
                      F.filter(blocks, lambda b: chosen(b) & ((b == last) | ~chosen(b + 1))), passage)
    full = (F.col("extra") == F.col("size")) & (F.col("size") > 0)
    return (placed.join(quota, ["skey", "shard"], "left")
            .withColumn("seats", F.least("seats", "blocks")).withColumn("phase", phase)
            .withColumn("extra", F.coalesce(chosen_words(F.col("end")) - chosen_words(F.col("start")), F.lit(0)))
            .select("doc_id", "source", F.col("size").cast("long"), *[F.col("others")[c].alias(c) for c in others], F.col("source_size").cast("long"), "target",
                    (F.col("passes") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
                    (F.col("passes") + full.cast("long")).cast("long").alias("whole"),
                    F.when(~full & (F.col("extra") > 0), runs).otherwise(F.array()).alias("passages")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, kept so that texts are read once."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def taken_texts(text: Column, size: Column, whole: Column, passages: Column) -> Column:
    """Array of ``text`` and ``words``: the full text ``whole`` times, then every passage as it stands in the text."""
    full = F.array_repeat(F.struct(text.alias("text"), size.alias("words")), whole.cast("int"))

    def cut(words: Column) -> Column:
        return F.transform(passages, lambda p: F.struct(
            F.rtrim(F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")), ""),
                    F.lit(" \t\n\v\f\r")).alias("text"), p["words"].alias("words")))

    # As an element of an array the split text is made once, not for every passage.
    split = F.array(F.regexp_extract_all(text, F.lit(f"{WORD}{BLANK}*"), F.lit(0)))
    return F.when(F.size(passages) == 0, full).otherwise(F.concat(full, F.flatten(F.transform(split, cut))))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The corpus that the default mix makes of ``docs``.

    ``docs`` has ``doc_id``, ``source``, ``text`` and ``n_chars``; other columns are
    kept. A document gives one row for each time it is taken in full and one for
    each passage, with n_chars brought up to date and ``taken``, the words of the
    row. Documents of which nothing is taken give none. Rows are told apart by a
    written number, so ids may be NULL or repeated.
    """
    columns = [c for c in docs.columns if c != "taken"]
    path = f"{new_state_folder(docs.sparkSession, 'source-mix')}/documents.parquet"
    (docs.select(F.struct(*[c for c in columns if c != "text"]).alias("rest"), "text",
                 word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark"),
                 F.monotonically_increasing_id().alias("row")).write.parquet(path))
    written = docs.sparkSession.read.parquet(path)
    mix = mix_sources(written.select("rest.doc_id", "rest.source", "size", "mark", "row"), order=("doc_id", "mark"))
    taken = written.join(mix.where("taken > 0").select("row", "whole", "passages"), "row")
    texts = taken.select("rest", "size", F.explode(taken_texts(F.col("text"), F.col("size"), F.col("whole"),
                                                               F.col("passages"))).alias("part"))
    n_chars = F.when(F.col("part.words") == F.col("size"), F.col("rest.n_chars")).otherwise(F.length("part.text"))
    new = {"text": F.col("part.text"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return texts.select(*[(new[c] if c in new else F.col("rest")[c]).alias(c) for c in columns],
                        F.col("part.words").alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the default mix takes of every row of ``documents``."""
    mix = mix_sources(document_sizes(read_parquet_table(spark, tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "whole", "passages", "source")
