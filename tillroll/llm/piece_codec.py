"""Encoding texts to vocabulary pieces and back, for SentencePiece models of the merge type.

A text starts as single characters. All adjacent pairs that form a piece wait in
an agenda ordered by the piece's score, ties from the left; the best one is merged
and its new neighbours join the agenda until it is empty. Characters without a
piece are spelled in byte pieces. No piece of the usual vocabularies runs across
the start of a word, so words are merged one by one and remembered. The new words
of every Arrow batch are also encoded by the sentencepiece library, and all ids
decoded by it; each row tells whether both agree.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tillroll.sources.tables import read_parquet_table

SPACE = "▁"
# Latin letters, and the marks that usually end a word.
LETTERS, MARKS = "a-zA-ZÀ-ÖØ-öø-ɏ", ".,;:!?"
# Words longer than this are not remembered. After so many others, only those that come again stay.
LONGEST_WORD, MOST_WORDS = 64, 400_000
# Rows of an Arrow batch that are encoded at a time.
ROWS = 256


class PieceCodec(dict):
    """Encodes and decodes with one model; holds the ids of the words met so far, as bytes of int32."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in every]
        self.byte_ids = [i for i in every if self.library.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces for characters outside its vocabulary")
        special = {i for i in every if self.library.is_control(i) or self.library.is_unknown(i)}.union(self.byte_ids)
        self.ids = {pieces[i]: i for i in every if i not in special}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.spelling = [b"" if i in special else pieces[i].replace(SPACE, " ").encode() for i in every]
        for value, i in enumerate(self.byte_ids):
            self.spelling[i] = bytes([value])
        merged = {c for piece in self.ids if len(piece) > 1 for c in piece}
        self.alone = "".join(c for c in "\t\n\v\f\r" if c not in merged)
        self.words = re.compile(self._word_pattern())
        self.earlier, self.unchecked, self.unlike = {}, {}, set()

    def _word_pattern(self) -> str:
        """Cuts a text only where no piece can run across."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return r"(?s).+"
        pattern = rf"{SPACE}*[^{SPACE}{self.alone}]+|{SPACE}+" + (f"|[{self.alone}]" if self.alone else "")
        # Without the marks that end them there are fewer different words.
        ends = "".join(c for c in MARKS if not any(re.search(f"[{LETTERS}][{c}]", piece) for piece in self.ids))
        return rf"{SPACE}*[{LETTERS}]+(?=[{ends}])|{pattern}" if ends else pattern

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            found = self.unchecked[word] = array("i", self.merge(word)).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found

    def check(self) -> None:
        """Encode the words merged since the last check with the library and note those that it encodes otherwise.

        The library puts a blank before every text that isn't empty. Words without
        one, and single blanks, are encoded after a character that stands alone.
        """
        mark = self.alone[:1]
        before = len(self.library.encode(mark))
        fronted = [len(word) > 1 and word[0] == SPACE for word in self.unchecked]
        texts = [word[1:] if front else mark + word for word, front in zip(self.unchecked, fronted)]
        for (word, found), front, ids in zip(self.unchecked.items(), fronted, self.library.encode(texts, num_threads=1)):
            if array("i", ids if front else ids[before:]).tobytes() != found:
                self.unlike.add(word)
        self.unchecked.clear()

    def merge(self, word: str) -> list[int]:
        """Piece ids of one word by merging the best adjacent pair until none is left."""
        size, cost_of = len(word), self.costs.get
        ends = list(range(1, size + 1))  # where the symbol that starts here ends, 0 inside a symbol
        starts = list(range(-1, size))  # where the symbol that ends here starts
        agenda = [(cost, at, at + 2) for at in range(size - 1) if (cost := cost_of(word[at:at + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, start, end = heappop(agenda)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been merged with another neighbour
            ends[start], ends[middle], starts[end] = end, 0, start
            if end < size and (cost := cost_of(word[start:ends[end]])) is not None:
                heappush(agenda, (cost, start, ends[end]))
            if start and (cost := cost_of(word[starts[start]:end])) is not None:
                heappush(agenda, (cost, starts[start], end))
        found, at = [], 0
        while at < size:
            symbol, at = word[at:ends[at]], ends[at]
            if (number := self.ids.get(symbol)) is None:
                found += [self.byte_ids[b] for b in symbol.encode()]
            else:
                found.append(number)
        return found

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Piece ids of each text, without begin and end marks, and whether the library has the same for all its words."""
        words = [self.words.findall(self.library.normalize(text)) for text in texts]
        found = [np.frombuffer(b"".join(map(self.__getitem__, w)), np.int32) for w in words]
        self.check()
        return found, [not self.unlike or self.unlike.isdisjoint(w) for w in words]

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for; the blank that encoding puts in front is taken off."""
        return b"".join(map(self.spelling.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _with_codec(rows: DataFrame, model: str, column: str, added: list[StructField], convert) -> DataFrame:
    """``rows`` with the columns ``added`` that ``convert(codec, values)`` makes of ``column``, some rows at a time."""
    with open(model, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in rows.columns if c not in {f.name for f in added}]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *convert(codec, part.column(column))],
                                                 [*kept, *(f.name for f in added)])

    return rows.mapInArrow(convert_batches, StructType([*(rows.schema[c] for c in kept), *added]))


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the piece ``ids`` of its ``text``.

    ``model`` is the path of a SentencePiece model of the merge type with byte
    pieces; the driver reads it and sends it to the executors (about 0.5 MB).
    ``encoded_alike`` tells whether the sentencepiece library gives the same ids for
    all words of the text. A NULL or empty text has no ids. Every row is encoded on its own, whatever its id,
    and other columns are left out.
    """
    def convert(codec: PieceCodec, texts: pa.Array) -> list[pa.Array]:
        found, alike = codec.encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))), pa.array(alike)]

    added = [StructField("ids", ArrayType(IntegerType())), StructField("encoded_alike", BooleanType())]
    encoded = _with_codec(docs.select("doc_id", "text"), model, "text", added, convert)
    return encoded.select("doc_id", "ids", "encoded_alike")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text that its column ``ids`` stands for as ``decoded``.

    ``decoded_alike`` tells whether the sentencepiece library decodes to the same
    text. NULL stands for no ids, which give an empty text.
    """
    def convert(codec: PieceCodec, ids: pa.Array) -> list[pa.Array]:
        # Through numpy, which makes Python numbers many times faster than Arrow does.
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ids = [flat[start:end].tolist() for start, end in zip([0, *ends], ends)]
        found = [codec.decode(i) for i in ids]
        alike = [a == b for a, b in zip(found, codec.library.decode(ids, num_threads=1))]
        return [pa.array(found, pa.string()), pa.array(alike)]

    added = [StructField("decoded", StringType()), StructField("decoded_alike", BooleanType())]
    return _with_codec(encoded, model, "ids", added, convert)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again: number of ids, and digests of the ids and of the text.

    The default model lies in the folder TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode_ids(encode_texts(read_parquet_table(spark, tables_dir, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "encoded_alike", "decoded_alike")
