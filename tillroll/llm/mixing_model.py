"""A language model that mixes the bit predictions of several hashed contexts.

A text is a sequence of words with an end mark. Every word is coded as a path of
binary decisions: frequent words by their number in a dictionary, the others as
an escape followed by their bytes. A word outside the dictionary is also predicted
by how often the corpus holds it; these counts are joined, as they grow with the
corpus.

For each decision several predictors, each knowing another part of the context,
state a probability from counts. Their log-odds are added with weights that a
gate selects by the depth of the decision and by how often the fullest context
was was seen. The weights are learned online, one step per batch of decisions, each
decision predicted without its own occurrence. As contexts are hashed into a fixed
number of rows, the mixed probabilities of all words fit into a table of known
size.

Word order beyond that comes from phrases. Some dictionary words end a phrase
wherever they stand, so every text falls into phrases in one way only. How often each
phrase follows each such word is counted over the whole corpus, in a table that grows
with it and is joined. This predictor refines the mixed one with a weight that adapts
to each text: the text's probability is averaged over several weights, so the one
that suits it prevails as the text goes on.
"""

from __future__ import annotations

from base64 import b64encode
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import as_bytes, cut_lineage, text_pieces
from tillroll.sources.tables import read_parquet_table

END = b"\n"
ESCAPE = (1 << 17) - 1


@dataclass(frozen=True)
class Shape:
    """A table of ``outer`` x ``inner`` contexts for ``symbols`` outcomes."""
    outer: int
    inner: int
    symbols: int

    @property
    def size(self) -> int:
        return self.outer * self.inner * self.symbols


# Words: the latest of the 31 most frequent words, and a hash of the previous word.
WORDS = Shape(32, 2, 1 << 17)
# Bytes: the lower bits of the previous byte, and a hash of the two before it.
BYTES = Shape(32, 512, 256)
# Part of each word's probability that comes from the words of the text so far.
REPEATS = 0.1
# Every so many dictionary words, by frequency, there is one that ends a phrase.
PHRASE_ENDS = 8
# Parts of a phrase's probability that come from the phrases counted in the corpus; each text finds its own.
PHRASE_WEIGHTS = (0.001, 0.1, 0.9)


def word_contexts(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row of ``WORDS`` for each word of several texts, from the dictionary numbers before it in its text.

    ``first`` is the place of the first word of each word's text.
    """
    place = np.arange(len(ids))
    latest = np.concatenate(([-1], np.maximum.accumulate(np.where(ids < WORDS.outer - 1, place, -1))[:-1]))
    outer = np.where(latest >= first, ids[latest] + 1, 0)
    previous = np.where(place > first, np.concatenate(([0], ids[:-1])), 0)
    return outer * WORDS.inner + (previous * 2654435761 >> 16) % WORDS.inner


def byte_contexts(data: np.ndarray) -> np.ndarray:
    """Row of ``BYTES`` for each byte of space-terminated words; contexts start anew with each word."""
    padded = np.concatenate((np.full(3, 32), data)).astype(np.int64)
    one, two, three = padded[2:-1], padded[1:-2], padded[:-3]
    two = np.where(one == 32, 32, two)
    three = np.where(two == 32, 32, three)
    return one % BYTES.outer * BYTES.inner + ((two * 256 + three) * 2654435761 >> 16) % BYTES.inner


def _decisions(counts: np.ndarray) -> list[np.ndarray]:
    """Counts (..., 2) of both outcomes of the decisions on each level, from the first to the last."""
    levels = []
    while counts.shape[-1] > 1:
        pairs = counts.reshape(*counts.shape[:-1], -1, 2)
        levels.append(pairs)
        counts = pairs.sum(axis=-1)
    return levels[::-1]


class Mixer:
    """Turns context counts of one ``Shape`` into mixed log10 probabilities."""

    GATES = 12
    PRIOR = 0.4

    def __init__(self, counts: np.ndarray, shape: Shape):
        self.shape = shape
        self.outer = counts = counts.reshape(shape.outer, shape.inner, shape.symbols).astype(np.float32)
        self.by_inner = _decisions(counts.sum(axis=0))
        self.overall = _decisions(counts.sum(axis=(0, 1)))
        self.weights = np.full((len(self.overall), self.GATES, 4), 0.25)

    def _levels(self, counts: np.ndarray):
        """Per level, the counts that the four predictors go by for one outer context; the last is the fullest."""
        for level, (joint, outer) in enumerate(zip(_decisions(counts), _decisions(counts.sum(axis=0)))):
            yield level, [np.broadcast_to(pairs, joint.shape)
                          for pairs in (self.overall[level], self.by_inner[level], outer, joint)]

    def _predictions(self, counts: list[np.ndarray]):
        """Gate and log-odds of the predictors from counts of both outcomes."""
        odds = np.stack([np.log((yes + self.PRIOR) / (no + self.PRIOR)) for no, yes in counts], axis=-1)
        return np.minimum(np.log2(counts[-1][0] + counts[-1][1] + 1).astype(int), self.GATES - 1), odds

    def learn(self, rate: float = 0.2) -> Mixer:
        """Go through all counted decisions and correct the weights after each batch."""
        for row in self.outer:
            for level, pairs in self._levels(row):
                gradient, curvature = np.zeros((self.GATES, 4)), np.ones((self.GATES, 4))
                for bit in (0, 1):
                    at = np.nonzero(pairs[-1][..., bit])
                    times = pairs[-1][..., bit][at]
                    gate, odds = self._predictions([(p[..., 0][at] - (bit == 0), p[..., 1][at] - (bit == 1)) for p in pairs])
                    p = 1 / (1 + np.exp(-(self.weights[level][gate] * odds).sum(axis=-1)))
                    for k in range(4):
                        gradient[:, k] += np.bincount(gate, times * (bit - p) * odds[:, k], self.GATES)
                        curvature[:, k] += np.bincount(gate, times * p * (1 - p) * odds[:, k] ** 2, self.GATES)
                self.weights[level] += rate * np.clip(gradient / curvature, -1, 1)
        return self

    def table(self) -> np.ndarray:
        """log10 probability of every symbol in every context; the probabilities of each row add up to one."""
        rows = np.empty(self.outer.shape, np.float32)
        for counts, row in zip(self.outer, rows):
            known = np.zeros((self.shape.inner, 1), np.float32)
            for level, pairs in self._levels(counts):
                gate, odds = self._predictions([(p[..., 0], p[..., 1]) for p in pairs])
                z = (self.weights[level].astype(np.float32)[gate] * odds).sum(axis=-1)
                no = -np.logaddexp(0, z)
                known = np.stack((known + no, known + no + z), -1).reshape(len(known), -1)
            row[:] = known / np.log(10)
        return rows.reshape(-1, self.shape.symbols)


@dataclass
class Dictionary:
    """The most frequent words, most frequent first, with their counts."""
    words: list[bytes]
    counts: np.ndarray

    @cached_property
    def entries(self) -> pa.Array:
        return pa.array(self.words, pa.binary()).cast(pa.string())

    @cached_property
    def end(self) -> int:
        """The number of the end mark."""
        return int(self.look_up(pa.array([END], pa.string()))[0])

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Each word's number, or ``ESCAPE``."""
        return pc.fill_null(pc.index_in(words, self.entries), ESCAPE).to_numpy().astype(np.int64)


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, then the end mark."""
    return [*text.lower().split(), END] if text else [END]


def all_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ``tokens`` of all texts in a row, and the place where each text starts."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    words = split.flatten()
    found = np.flatnonzero(pc.binary_length(words).to_numpy())
    sizes = np.bincount(pc.list_parent_indices(split).to_numpy()[found], minlength=len(texts)) + 1
    ends = np.cumsum(sizes) - 1
    order = np.full(sizes.sum(), len(words))
    order[np.delete(np.arange(len(order)), ends)] = found
    return pa.concat_arrays([words, pa.array([END], pa.string())]).take(pa.array(order)), ends + 1 - sizes


def text_starts(starts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` words, the place where its text starts."""
    return np.repeat(starts, np.diff(np.append(starts, n)))


def spelled(words: list[bytes]) -> np.ndarray:
    """The bytes of the words with a space after each."""
    return np.frombuffer(b"".join(chain.from_iterable(zip(words, repeat(b" ")))), np.uint8)


def occurrences(ids: np.ndarray, first: np.ndarray, rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How often each word came before in its text, and how often it stands in the whole text.

    ``rare`` holds the words outside the dictionary, which ``ids`` does not tell apart.
    """
    words = ids.copy()
    words[ids == ESCAPE] += rare.dictionary_encode().indices.to_numpy()
    keys = first * (ESCAPE + len(rare) + 1) + words
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    times = np.diff(np.append(starts, len(ids)))
    before, total = np.empty_like(ids), np.empty_like(ids)
    before[order] = np.arange(len(ids)) - np.repeat(starts, times)
    total[order] = np.repeat(times, times)
    return before, total


def phrases(ids: np.ndarray, end: int, texts=(0,)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each phrase starts, the word before it, and a hash of both.

    ``texts`` are the places where texts start, and ``end`` is the number of the end
    mark, which stands before the first phrase of each.
    Words outside the dictionary are alike here, as their own probability is added apart.
    """
    starts = np.union1d(texts, np.flatnonzero(ids[:-1] % PHRASE_ENDS == 0) + 1)
    before = ids[starts - 1]
    before[np.searchsorted(starts, texts)] = end
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    powers = np.cumprod(np.full(place.max() + 2, 0x9E3779B97F4A7C15, np.uint64))

    def scatter(x: np.ndarray) -> np.ndarray:
        x = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)

    keys = scatter(np.add.reduceat(scatter(ids) * powers[place + 1], starts) + scatter(before))
    return starts, before, keys.view(np.int64)


def fit_tables(counts: np.ndarray, dictionary: Dictionary) -> tuple[np.ndarray, np.ndarray]:
    """Probability tables for words and bytes from ``context_counts``.

    Words seen once tell how often new words come, so they are counted as escapes
    too, and every dictionary word is one more example of how words are spelled.
    """
    by_word, by_byte = counts[:WORDS.size].reshape(-1, WORDS.symbols), counts[WORDS.size:].copy()
    once = np.count_nonzero(dictionary.counts == 1) + 1
    escapes = by_word[:, ESCAPE] + once * by_word.sum(axis=1) / max(1, by_word.sum())
    by_word = by_word.copy()
    by_word[:, ESCAPE] = np.ceil(escapes)
    data = spelled(dictionary.words)
    by_byte += np.bincount(byte_contexts(data) * BYTES.symbols + data, minlength=BYTES.size)
    return Mixer(by_word, WORDS).learn().table(), Mixer(by_byte, BYTES).learn().table()


def spelling_scores(words: list[bytes], by_byte: np.ndarray) -> np.ndarray:
    """log10 probability of the spelling of each word."""
    if not words:
        return np.empty(0)
    data = spelled(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    return np.add.reduceat(by_byte[byte_contexts(data), data], starts, dtype=float)


def token_scores(ids: np.ndarray, first: np.ndarray, before: np.ndarray, again: np.ndarray, by_word: np.ndarray) -> np.ndarray:
    """log10 probability of each word after the words before it in its text.

    Where a word outside the dictionary comes first in the text, its probability
    is that of the escape alone: the spelling is weighed against its count later.
    Later on ``again``, the score of its spelling, is added.
    """
    scores = by_word[word_contexts(ids, first), ids] + again
    mixed = scores + np.log10(1 - REPEATS)
    # A word that the text already holds is likelier than the tables say.
    at = np.flatnonzero(before)
    repeated = np.log(REPEATS * before[at] / (at - first[at]))
    mixed[at] = np.logaddexp(mixed[at] * np.log(10), repeated) / np.log(10)
    return mixed


def rare_word_score(spelling: Column, count: Column, rare_tokens: int, rare_once: int) -> Column:
    """log10 probability of a word outside the dictionary after an escape, from its spelling and its count.

    Of the ``rare_tokens`` such words in training, the ``rare_once`` seen a single
    time tell how often an escaped word is new.
    """
    new = min(1.0, max(0.01, rare_once / rare_tokens)) if rare_tokens else 1.0
    by_spelling = spelling + F.log10(F.lit(new))
    if new == 1:
        return by_spelling
    by_count = (1 - new) / rare_tokens * count
    return F.when(count > 0, F.log10(by_count + F.pow(F.lit(10.0), by_spelling))).otherwise(by_spelling)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts, end marks included."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in as_bytes(batch.column("text")):
                counts.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["word", "c"])

    return docs.select("text").mapInArrow(rows, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def frequent_words(counts: DataFrame, most: int = ESCAPE) -> Dictionary:
    """All words from some count on, at most ``most``.

    The count is found from the number of words per eighth of a power of two, so
    that only the chosen words are sorted and sent to the driver.
    """
    step = F.floor(F.log2("c") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("c").alias("least"))
    room, least = most, None
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        room -= row["words"]
        if room < 0:
            break
        least = row["least"]
    found = counts.where(F.col("c") >= F.lit(least)).orderBy(F.desc("c"), "word").toArrow()
    return Dictionary(found["word"].cast(pa.binary()).to_pylist(), found["c"].to_numpy())


def context_counts(docs: DataFrame, dictionary) -> np.ndarray:
    """How often each word and byte followed each context: ``WORDS``, then ``BYTES``, in one array."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.int32)]
            for piece in text_pieces([batch]):
                words, starts = all_tokens(piece.column("text"))
                ids = dictionary.value.look_up(words)
                keys.append((word_contexts(ids, text_starts(starts, len(ids))) * WORDS.symbols + ids).astype(np.int32))
                data = spelled(as_bytes(words.filter(pa.array(ids == ESCAPE))))
                keys.append((WORDS.size + byte_contexts(data) * BYTES.symbols + data).astype(np.int32))
            seen, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n, pa.int64())], ["key", "n"])

    found = (docs.select("text").mapInArrow(rows, "key int, n long").groupBy("key")
             .agg(F.sum("n").cast("float").alias("n")).toArrow())
    counts = np.zeros(WORDS.size + BYTES.size, np.float32)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    return counts


def phrase_words(keys: np.ndarray) -> pa.Array:
    """Phrase hashes as strings of twelve characters, as ``phrase_word`` writes them.

    They begin with capital letters, which no lower-cased word does.
    """
    padded = np.zeros((len(keys), 9), np.uint8)
    padded[:, 1:] = keys.astype(">i8").view(np.uint8).reshape(-1, 8)
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * 12)
    return pa.StringArray.from_buffers(len(keys), offsets.buffers()[1], pa.py_buffer(b64encode(padded)))


def phrase_word(key: Column) -> Column:
    """A phrase hash as a string."""
    return F.base64(F.unhex(F.lpad(F.hex(key), 18, "0")))


def phrase_counts(docs: DataFrame, dictionary) -> DataFrame:
    """How often each phrase followed the word before it: ``word``, the hash of both as a string, and ``c``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.int64)]
            for piece in text_pieces([batch]):
                words, starts = all_tokens(piece.column("text"))
                keys.append(phrases(dictionary.value.look_up(words), dictionary.value.end, starts)[2])
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["key", "n"])

    return (docs.select("text").mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("c"))
            .select(phrase_word(F.col("key")).alias("word"), "c"))


def phrase_score(score: Column, spelling: Column, count: Column, of: Column, own: Column, weight: float) -> Column:
    """log10 probability of a phrase from the mixed one, ``score``, and its ``count`` among ``of`` phrases after the same word.

    ``own`` is 1 for a text that was counted itself, so that no phrase is predicted from
    its own occurrence. ``spelling`` belongs to words outside the dictionary.
    """
    counted = F.when((count > own) & (of > own), (count - own) / (of - own))
    mixed = score + F.lit(float(np.log10(1 - weight)))
    other = F.log10(counted * weight) + spelling
    high = F.greatest(mixed, other)
    return F.when(counted.isNull(), mixed).otherwise(high + F.log10(1 + F.pow(F.lit(10.0), F.least(mixed, other) - high)))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model learned where ``training`` holds.

    Returns doc_id, held_out, n_tokens (words and the end mark), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by word counts
    with one added), score (log10 probability by the mixing model) and
    bits_per_byte of the lower-cased words with single blanks. A NULL or empty
    text is an end mark alone. Every row is scored on its own, also if its doc_id is
    NULL or repeated. The executors receive the dictionary and the two
    probability tables, about 55 MB whatever the size of the corpus; counts of
    rarer words and of phrases are joined.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", (~F.coalesce(training, F.lit(False))).alias("held_out"))
    learned = docs.where(~F.col("held_out"))
    counts = cut_lineage(word_counts(learned))
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                       F.count_if(F.col("c") == 1).alias("once")).first()
    context = docs.sparkSession.sparkContext
    frequent = frequent_words(counts)
    rare_tokens = total["n"] - int(frequent.counts.sum())
    rare_once = total["once"] - int(np.count_nonzero(frequent.counts == 1))
    dictionary = context.broadcast(frequent)
    seen = context_counts(learned, dictionary)
    tables = context.broadcast(fit_tables(seen, frequent))
    del seen
    counts = counts.unionByName(phrase_counts(learned, dictionary))

    names = ["row", "doc_id", "word", "held_out", "times", "n_tokens", "known", "logs", "score", "size"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, by_byte = tables.value
        plus_one = np.append(np.log10(dictionary.value.counts + 1), np.zeros(ESCAPE + 1 - len(dictionary.value.counts)))
        frequencies = np.zeros(ESCAPE + 1, np.int64)
        frequencies[:len(dictionary.value.counts)] = dictionary.value.counts
        # A text makes many rows, so those of a whole batch would take much memory here and in Spark.
        for batch in text_pieces(batches):
            words, starts = all_tokens(batch.column("text"))
            ids = dictionary.value.look_up(words)
            first = text_starts(starts, len(ids))
            text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            escaped = np.flatnonzero(ids == ESCAPE)
            rare = words.take(pa.array(escaped))
            before, times = occurrences(ids, first, rare)
            spelling = np.zeros(len(ids))
            spelling[escaped] = spelling_scores(as_bytes(rare), by_byte)
            again = np.where(before > 0, spelling, 0)
            scores = token_scores(ids, first, before, again, by_word)
            n_tokens = np.diff(np.append(starts, len(ids)))
            known = n_tokens - np.bincount(text[escaped], minlength=len(starts))
            size = np.add.reduceat(pc.binary_length(words).to_numpy(), starts, dtype=np.int64) + n_tokens - 1

            new = escaped[before[escaped] == 0]
            number, held_out = batch.column("row").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
            # A text's own row must not match a word, nor meet all others under one key.
            own = pa.array([f"\n{row}" for row in number.tolist()], pa.string())

            def column(of_text, of_word, kind: pa.DataType) -> pa.Array:
                of_word = pa.nulls(len(new), kind) if of_word is None else pa.array(of_word, kind)
                return pa.concat_arrays([pa.array(of_text, kind), of_word])

            yield pa.RecordBatch.from_arrays(
                [column(number, number[text[new]], pa.int64()), column(batch.column("doc_id"), None, pa.int64()),
                 pa.concat_arrays([own, words.take(pa.array(new))]), column(held_out, None, pa.bool_()),
                 column(np.zeros(len(starts), np.int64), times[new], pa.int64()), column(n_tokens, None, pa.int64()),
                 column(known, None, pa.int64()), column(np.add.reduceat(plus_one[ids], starts), None, pa.float64()),
                 column(np.zeros(len(starts)), spelling[new], pa.float64()), column(size, None, pa.int64())], names)

            at, preceding, keys = phrases(ids, dictionary.value.end, starts)
            nothing = pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[text[at]]), nothing, phrase_words(keys), pa.array(held_out[text[at]]),
                 pa.array(np.full(len(at), -1)), nothing, pa.array(frequencies[preceding]),
                 pa.array(np.add.reduceat(again, at)), pa.array(np.add.reduceat(scores, at)), nothing], names)

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        rows, "row long, doc_id long, word string, held_out boolean, times long, n_tokens long, known long, "
              "logs double, score double, size long")
    text, rare, phrase = (F.col("times") == 0, F.col("times") > 0, F.col("times") < 0)
    rare_score = rare_word_score(F.col("score"), F.col("c"), rare_tokens, rare_once)
    own = F.when(F.col("held_out"), 0).otherwise(1)
    by_weight = [F.sum(F.when(phrase, phrase_score(F.col("score"), F.col("logs"), F.col("c"), F.col("known"), own, weight)))
                 for weight in PHRASE_WEIGHTS]
    highest = F.greatest(*[f"by_{k}" for k in range(len(by_weight))])
    average = F.log10(sum(F.pow(F.lit(10.0), F.col(f"by_{k}") - highest) for k in range(len(by_weight))) / len(by_weight))
    scored = (parts.join(counts, "word", "left").groupBy("row")
              .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                   (F.max(F.when(text, F.col("known")))
                    + F.coalesce(F.sum(F.when(rare & (F.col("c") > 0), F.col("times"))), F.lit(0))).alias("n_known"),
                   (F.max(F.when(text, F.col("logs")))
                    + F.coalesce(F.sum(F.when(rare, F.col("times") * F.log10(F.col("c") + 1))), F.lit(0.0))).alias("logs"),
                   F.coalesce(F.sum(F.when(rare, rare_score)), F.lit(0.0)).alias("rare"),
                   *[score.alias(f"by_{k}") for k, score in enumerate(by_weight)], F.max("size").alias("size"))
              .withColumn("score", F.col("rare") + highest + average))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(total["n"] + total["v"] + 1.0))).alias("base_score"),
        "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("size")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``; about one in seven, chosen by the CRC of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_parquet_table(spark, tables_dir, "documents"), ~held_out)
