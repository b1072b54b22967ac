"""Bounded-space packing of tokenized documents into training sequences.

Each partition keeps a fixed number of open windows.  A document's whole
windows are emitted at once; its rest goes into the open window that it fills
best.  When none has room, the fullest window is emitted and a new one opened.
What is still open at the end of the partitions is packed again together.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm.staging import Staging
from candlewick.llm.token_counts import new_tokenizer

WINDOW = 4096
OPEN_WINDOWS = 64
END_ID = 2
# Windows left over that one task packs again.
MERGED_WINDOWS = 4096
# Words in each of a task's two tables of ids (together about 30 MB), and the longest of them.
REMEMBERED_WORDS = 100_000
REMEMBERED_CHARS = 50

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Letters, then ASCII marks, which are tokens of their own; an apostrophe may belong to letters after it.
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words between blanks.

    For a tokenizer that splits at white space and drops it, a text's ids are
    its words' ids in a row.  A full table is set aside and the next one takes
    over the words that still occur, so frequent ones are not encoded again.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = new_tokenizer(definition)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        # Such a word needs no more than its spelling and the bare model, which is much faster.
        self.spelling = {ord(c): self._spelled(c) for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)}
        self.plain = self._model_ids("probé") + self._ids(",**") == self._ids("Probé,**")

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            plain = _PLAIN_WORD.fullmatch(word) if self.plain else None
            if plain and (letters := plain[1].lower()) != word:
                found = self[letters] + (self[plain[2]] if plain[2] else b"")
            elif plain:
                found = self._model_ids(word)
            else:
                found = self._ids(word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = found
        return found

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spelled(self, letter: str) -> str:
        """The letter as the model gets it: as the characters that stand for its bytes."""
        if self.tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _model_ids(self, letters: str) -> bytes:
        spelled = letters if letters.isascii() else letters.translate(self.spelling)
        ids = [token.id for token in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@dataclass
class OpenWindow:
    used: int = 0
    pieces: list[tuple] = field(default_factory=list)


class WindowPacker:
    """Best fit over at most ``limit`` open windows."""

    def __init__(self, limit: int, window: int = WINDOW) -> None:
        self.limit, self.window = limit, window
        self.open: list[OpenWindow] = []

    def add(self, piece: tuple, length: int) -> OpenWindow | None:
        """Place a piece shorter than a window; returns the window that is finished by it, if any."""
        fits = [w for w in self.open if w.used + length <= self.window]
        finished = None
        if fits:
            target = max(fits, key=lambda w: w.used)
        else:
            if len(self.open) >= self.limit:
                finished = max(self.open, key=lambda w: w.used)
                self.open.remove(finished)
            target = OpenWindow()
            self.open.append(target)
        target.pieces.append((*piece, target.used))
        target.used += length
        if target.used == self.window:
            self.open.remove(target)
            finished = target
        return finished


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its token ids and one end id; a null or empty text is the
    end id alone.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's.  ``ids_crc32`` is taken over the piece's ids as
    little-endian unsigned 32-bit integers.  Documents longer than a window
    are cut at whole windows, others stay in one piece.  Repeated rows are
    packed as often as they occur.
    """
    staging = Staging(docs.sparkSession, "packing")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Gone with the task: a worker that waits or serves other jobs holds no words.
        words = WordIds(definition.value)
        packer = WindowPacker(OPEN_WINDOWS)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), 128):
                part = batch.slice(first, 128)
                done: list[tuple] = []
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = words.encode(text or "") + END_ID.to_bytes(4, "little")
                    total = len(ids) // 4
                    for start in range(0, total, WINDOW):
                        length = min(WINDOW, total - start)
                        piece = (doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total)
                        if length == WINDOW:
                            done.append((*piece, True, sequence, 0))
                            sequence += 1
                        elif finished := packer.add(piece, length):
                            done += _rows(finished, True, sequence)
                            sequence += 1
                yield _batch(done, schema)
        left: list[tuple] = []
        for window in packer.open:
            left += _rows(window, False, sequence)
            sequence += 1
        yield _batch(left, schema)

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(_PIECE).to_pylist(), key=lambda r: (-r["length"], r["start"], r["ids_crc32"]))
        packer = WindowPacker(len(rows))
        sequence = (1 << 62) + (table.column("part")[0].as_py() << 32)
        done: list[tuple] = []
        for row in rows:
            if finished := packer.add(tuple(row.values()), row["length"]):
                done += _rows(finished, True, sequence)
                sequence += 1
        for window in packer.open:
            done += _rows(window, True, sequence)
            sequence += 1
        return pa.Table.from_batches([_batch(done, schema)])

    ddl = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, closed boolean, sequence_id long, offset long"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    placed = staging.keep(texts.mapInArrow(place, ddl), "placed")
    still_open = placed.where("NOT closed")
    windows = still_open.select("sequence_id").distinct().count()
    parts = max(1, -(-windows // MERGED_WINDOWS))
    dealt = still_open.withColumn("part", F.pmod(F.xxhash64("sequence_id"), F.lit(parts)))
    merged = dealt.groupBy("part").applyInArrow(merge, ddl)
    return placed.where("closed").union(merged).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


_PIECE = ["id", "start", "length", "ids_crc32", "doc_tokens"]


def _rows(window: OpenWindow, closed: bool, sequence: int) -> list[tuple]:
    return [(*piece, closed, sequence, offset) for *piece, offset in window.pieces]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
