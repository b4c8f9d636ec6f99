"""Pack tokenised documents into training sequences by harmonic classes.

Documents may be cut, so each is cut to lengths that fill sequences well: whole
sequences first, then the largest unit fraction of a sequence that fits, and so
on down to a short rest.  Every class of pieces, one per fraction, has sequences
of its own that hold a fixed number of pieces; rests follow each other, cut
where a sequence is full.  A worker needs to know nothing of the others, so
packing takes no shuffle.

Sequences that a task cannot fill are opened again: their pieces, a few
sequences per class and task, are packed by fewer tasks, until one is left.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from coachlens.llm.bpe import chunks
from coachlens.llm.shared import slices
from coachlens.session import shared_path

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: Pieces shorter than a sequence divided by this number are rests.
CLASSES = 16
#: Sequences' worth of open tokens that one task packs again.
OPEN_SEQUENCES = 2048
#: Words whose ids a worker remembers: those that occurred since half as many new ones came.
CACHE_ENTRIES = 1_000_000
#: Pieces that a task hands on at a time.
BATCH_PIECES = 512

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]*)([.,;:!?]*)")


class WordEncoder(dict):
    """Token ids of a text, by a tokenizer that never joins what white space separates.

    Maps each word that has occurred to its ids, as little-endian unsigned
    32-bit integers.  The tokenizer must also keep letters and the punctuation
    behind them apart.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.definition = definition
        self.tokenizer = None
        self.older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.definition,)

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        plain = map(self.tokenizer.normalizer.normalize_str, letters)
        self.inner = {ord(a): self.tokenizer.pre_tokenizer.pre_tokenize_str(b)[0][0] for a, b in zip(letters, plain)}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word) or self._tokenised(word)
        if len(word) <= 64:
            self[word] = found
        return found

    def _tokenised(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None or not plain[1]:
            return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        if plain[2]:
            return self[plain[1]] + self[plain[2]]
        inner = word.lower() if word.isascii() else word.translate(self.inner)
        return b"".join([self.packed[t.id] for t in self.tokenizer.model.tokenize(inner)])  # letters: one unit

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if self.tokenizer is None:
            self._load()
        parts = []
        for chunk in chunks(text):
            if len(self) > CACHE_ENTRIES // 2:
                self.older = dict(self)
                self.clear()
            parts.append(b"".join(map(self.__getitem__, chunk.replace("\n", " ").replace("\t", " ").split(" "))))
        return b"".join(parts)


def cut_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> list[tuple[int, int]]:
    """The pieces of a document as ``(length, class)``, longest first.

    Class ``k`` below ``classes`` has pieces of exactly ``capacity // k``
    tokens; class ``classes`` has the rests, which are shorter.
    """
    cut = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = -(-capacity // rest)
        if k >= classes:
            cut.append((rest, classes))
            break
        cut.append((capacity // k, k))
        rest -= capacity // k
    return cut


class Bins:
    """The open sequences of one task, one for each class.

    A piece is ``(key, start, ids, tokens)``.  ``done`` collects the pieces
    of full sequences, each with its sequence's number and its offset there.
    """

    def __init__(self, capacity: int = SEQUENCE_TOKENS, classes: int = CLASSES, first: int = 0) -> None:
        self.capacity, self.classes, self.next = capacity, classes, first
        self.open: dict[int, list[tuple]] = {}
        self.used = 0  # tokens in the open sequence of the rests
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next, offset))
            offset += len(piece[2]) // 4
        self.next += 1

    def add_document(self, key, start: int, ids: bytes, tokens: int) -> None:
        """Cut ids, the document's from ``start`` on, and put the pieces into their classes' sequences."""
        at = 0
        for length, kind in cut_lengths(len(ids) // 4, self.capacity, self.classes):
            piece = (key, start + at, ids[4 * at:4 * (at + length)], tokens)
            at += length
            if kind == self.classes:
                self.add_rest(piece)
                continue
            held = self.open.setdefault(kind, [])
            held.append(piece)
            if len(held) == kind:
                self._close(self.open.pop(kind))

    def add_rest(self, piece: tuple) -> None:
        """Append to the rests' sequence; what is too long for it begins the next one."""
        key, start, ids, tokens = piece
        while ids:
            room = self.capacity - self.used
            part, ids = ids[:4 * room], ids[4 * room:]
            self.open.setdefault(self.classes, []).append((key, start, part, tokens))
            start += len(part) // 4
            self.used += len(part) // 4
            if self.used == self.capacity:
                self._close(self.open.pop(self.classes))
                self.used = 0

    def left(self) -> list[tuple]:
        """The pieces of the sequences that are not full, without a sequence."""
        return [(*piece, None, None) for pieces in self.open.values() for piece in pieces]

    def finish(self) -> None:
        """Join everything still open; the last sequences have powers of two as lengths and need no padding."""
        held, self.open, self.used = [p for k in sorted(self.open) for p in self.open[k]], {}, 0
        total = sum(len(p[2]) // 4 for p in held)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << i for i in range(self.capacity.bit_length(), -1, -1) if total % self.capacity >> i & 1]
        room, current = 0, []
        for key, start, ids, tokens in held:
            while ids:
                room = room or sizes.pop(0)
                part, ids = ids[:4 * room], ids[4 * room:]
                current.append((key, start, part, tokens))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(current)
                    current = []


def _packed(rows: DataFrame, read: Callable[[], Callable[[pa.RecordBatch], Iterable[tuple]]], schema: str, level: int,
            last: bool, capacity: int, classes: int) -> DataFrame:
    """Fill each task's own sequences with the documents that ``read`` finds in its batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = Bins(capacity, classes, (level << 56) + (TaskContext.get().partitionId() << 32))
        documents = read()
        for batch in batches:
            for part in slices(batch, 64):
                for document in documents(part):
                    bins.add_document(*document)
                    if len(bins.done) >= BATCH_PIECES:
                        yield table(bins.done)
                        bins.done.clear()
        if last:
            bins.finish()
        pieces = bins.done + bins.left()
        for start in range(0, len(pieces), BATCH_PIECES):
            yield table(pieces[start:start + BATCH_PIECES])

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   end: int = END_OF_TEXT, capacity: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> DataFrame:
    """Tokenise documents, end each with the id ``end`` and pack them into sequences.

    Returns one row per piece: the id column, ``start`` (ids of its document
    before it), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Sequences
    hold ``capacity`` tokens or up to ``classes`` fewer; the very last ones
    have powers of two as lengths.

    Null text counts as empty, and an empty text is its end id alone.  Rows
    with repeated or null ids are documents of their own.  An empty table
    gives an empty result.  Other columns are ignored.  ``tokenizer_file`` is
    read on the driver; see :class:`WordEncoder` for what it must keep apart.
    A task holds one document's ids, four bytes each.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(WordEncoder(file.read()))
    last_id = np.array([end], "<u4").tobytes()

    def texts() -> Callable[[pa.RecordBatch], Iterable[tuple]]:
        encoder = shared.value  # one per worker, so that it remembers words from task to task

        def read(batch: pa.RecordBatch) -> Iterator[tuple]:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text or "") + last_id
                yield key, 0, ids, len(ids) // 4
        return read

    def pieces() -> Callable[[pa.RecordBatch], Iterable[tuple]]:
        return lambda batch: zip(*(c.to_pylist() for c in batch.columns))

    key = docs.schema[id_column].dataType.simpleString()
    schema = f"key {key}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    folder = shared_path(spark, f"packed-{uuid.uuid4().hex}")
    packed = _packed(docs.select(id_column, text_column), texts, schema, 0, False, capacity, classes)
    level, last, done = 0, False, []
    while True:
        packed.write.parquet(f"{folder}/{level}")
        saved = spark.read.schema(packed.schema).parquet(f"{folder}/{level}")
        done.append(saved.where("sequence_id is not null"))
        if last:
            break
        left = saved.where("sequence_id is null").select("key", "start", "ids", "doc_tokens")
        tokens = left.agg(F.sum(F.octet_length("ids") / 4)).first()[0] or 0
        tasks = int(tokens // (OPEN_SEQUENCES * capacity)) + 1
        level, last = level + 1, tasks == 1
        dealt = left.repartition(tasks, F.xxhash64("key", "start", "ids")).sortWithinPartitions("key", "start", "ids")
        packed = _packed(dealt, pieces, schema, level, last, capacity, classes)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("key").alias(id_column), "start", "ids", "doc_tokens", "sequence_id", "offset")
