"""Removal of passages that an earlier document holds already.

Every byte position starts a suffix.  Sorting suffixes by their leading bytes,
most significant digit first and only through the threshold length, leaves
equal groups that are exactly the repeated windows of that length.

Most windows occur once, so two exchanges keep them out of the sort.  Each
window is known by its smallest hash of a shorter run of bytes, which equal
windows share.  Groups of documents first ask which of these hashes occur in
other documents, then send only windows under such a hash to be sorted.  What
a group sends is combined first, so the inside of a passage that very many
documents share arrives once per group.  The windows across its edges also hold
each document's own text and cannot be combined.  Where one hash has very many
of them, each window is sent by a hash of all its bytes instead, which spreads
them over all tasks and still brings equal windows together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coachlens.llm.shared import text_bytes

WINDOW_BYTES = 50
#: Length of the runs whose smallest hash stands for a window.
RUN_BYTES = 20
#: Text that a group of documents holds on average; bounds a task's memory.
GROUP_BYTES = 1 << 20
#: Windows that are hashed at a time.
CHUNK_BYTES = 1 << 16
#: Runs of windows under one hash that a single task sorts; those of a hash with more are spread.
CROWDED_RUNS = 20_000

_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash's base and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


class Texts:
    """A group's texts in one buffer, in order of id, and its runs of windows.

    A run holds neighbouring windows with the same smallest hash: those that
    start from ``starts`` up to but without ``ends``.
    """

    def __init__(self, table: pa.Table, window: int) -> None:
        table = table.sort_by([("doc", "ascending"), ("text", "ascending")])
        self.docs = table.column("doc").to_numpy()
        texts = table.column("text").to_pylist()
        self.data = b"".join(texts)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.window = window

    def find_runs(self) -> None:
        count = len(self.data) - self.window + 1
        self.starts = self.ends = np.zeros(0, np.int64)
        self.hashes = np.zeros(0, np.uint64)
        if count > 0:
            smallest = np.concatenate([self._smallest_hashes(i, min(i + CHUNK_BYTES, count))
                                       for i in range(0, count, CHUNK_BYTES)])
            inside = np.ones(count, bool)
            for start, end in zip(self.bounds.tolist(), self.bounds[1:].tolist()):
                inside[max(start, end - self.window + 1):end] = False
            edges = np.flatnonzero((smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, count]
            held = inside[starts]
            self.starts, self.ends = starts[held], ends[held]
            self.hashes = smallest[self.starts]
        self.owners = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.distinct, self.which = np.unique(self.hashes, return_inverse=True)

    def _smallest_hashes(self, start: int, end: int) -> np.ndarray:
        """For the windows from ``start`` to ``end``, the smallest hash of a run of bytes within."""
        codes = np.frombuffer(self.data, np.uint8)[start:end + self.window - 1].astype(np.uint64) + np.uint64(1)
        up, down = _powers(len(codes))
        sums = np.r_[np.uint64(0), np.cumsum(codes * up)]
        least = _mixed((sums[RUN_BYTES:] - sums[:-RUN_BYTES]) * down[:len(codes) - RUN_BYTES + 1])
        width, reach = self.window - RUN_BYTES + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        return np.minimum(least[:end - start], least[width - reach:][:end - start])

    def parts(self, count: int) -> np.ndarray:
        """Where each part of the hash range begins among the distinct hashes."""
        limits = np.array([(i << 64) // count for i in range(count)], np.uint64)
        return np.r_[np.searchsorted(self.distinct, limits), len(self.distinct)]


def _ask_hashes(texts: Texts, group: int, parts: int) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
    """The group's distinct hashes, which of them several of its documents have, and how many runs each has.

    Numbers of runs are rounded down to a power of two, of which the exponent is sent.
    """
    texts.find_runs()
    first = np.full(len(texts.distinct), len(texts.docs))
    last = np.zeros(len(texts.distinct), np.int64)
    np.minimum.at(first, texts.which, texts.owners)
    np.maximum.at(last, texts.which, texts.owners)
    runs = (np.frexp(np.bincount(texts.which, minlength=len(texts.distinct)))[1] - 1).astype(np.uint8)
    bounds = texts.parts(parts)
    for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if end > start:
            yield (part, group, texts.distinct[start:end].tobytes(), (first < last)[start:end].tobytes(),
                   runs[start:end].tobytes())


def _answer_hashes(asked: pa.Table, crowded_runs: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """For each group, which of its hashes occur in two documents or more, and the places of the crowded ones."""
    part = asked.column("part")[0].as_py()
    groups, hashes, several, runs = (asked.column(c).to_pylist() for c in ("grp", "hashes", "several", "runs"))
    sizes = [len(s) for s in several]
    values = np.frombuffer(b"".join(hashes), np.uint64)
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    repeated = np.frombuffer(b"".join(several), bool).copy()
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    firsts = np.flatnonzero(np.r_[True, ~same])
    total = np.add.reduceat(np.left_shift(1, np.frombuffer(b"".join(runs), np.uint8)[order], dtype=np.int64), firsts)
    crowded = np.zeros(len(values), bool)
    crowded[order] = np.repeat(total > crowded_runs, np.diff(np.r_[firsts, len(values)]))
    for group, start, size in zip(groups, np.cumsum([0, *sizes]), sizes):
        yield (group, part, np.packbits(repeated[start:start + size]).tobytes(),
               np.flatnonzero(crowded[start:start + size]).astype(np.int64).tobytes())


def _ask_windows(texts: Texts, answers: pa.Table, group: int, parts: int) -> Iterator[tuple]:
    """The stretches of text under repeated hashes, for sorting.

    A stretch that an earlier document of the group holds too is settled here.
    """
    texts.find_runs()
    repeated, crowded = np.zeros((2, len(texts.distinct)), bool)
    bounds = texts.parts(parts)
    for part, bits, places in zip(*(answers.column(c).to_pylist() for c in ("part", "repeated", "crowded"))):
        start, end = bounds[part:part + 2]
        repeated[start:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start)
        crowded[start + np.frombuffer(places, np.int64)] = True
    chosen = np.flatnonzero(repeated[texts.which])
    part_of = np.searchsorted(bounds, texts.which[chosen], "right") - 1
    seen: dict[bytes, int] = {}
    asked: dict[int, list[tuple[bytes, int, int]]] = {}
    settled = []
    data, more = texts.data, texts.window - 1
    for start, end, doc, part, spread in zip(
            texts.starts[chosen].tolist(), texts.ends[chosen].tolist(), texts.docs[texts.owners[chosen]].tolist(),
            part_of.tolist(), crowded[texts.which[chosen]].tolist()):
        stretch = data[start:end + more]
        if seen.setdefault(stretch, doc) < doc:
            settled.append((start, end))
        elif not spread:
            asked.setdefault(part, []).append((stretch, doc, start))
        else:
            for at in range(start, end):
                single = data[at:at + texts.window]
                if seen.setdefault(single, doc) < doc:
                    settled.append((at, at + 1))
                else:
                    asked.setdefault(xxhash.xxh3_64_intdigest(single) % parts, []).append((single, doc, at))
    if settled:
        asked.setdefault(0, [])
    for part, rows in asked.items():
        stretches, docs, starts = zip(*rows) if rows else ((), (), ())
        yield (part, group, b"".join(stretches), np.array([len(s) for s in stretches], np.int64).tobytes(),
               np.array(docs, np.int64).tobytes(), np.array(starts, np.int64).tobytes(),
               np.array(settled if part == 0 else [], np.int64).tobytes())


def repeated_windows(data: bytes, places: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Which windows of ``data`` equal one of a smaller document.

    A radix sort from the most significant digit, eight bytes at a time, no
    deeper than the window.  After each pass only groups of equal windows
    are left to sort further.
    """
    words = np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,))
    alive, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    for offset in [*range(0, window - 7, 8), *([window - 8] if window % 8 else [])]:
        digit = words[places[alive] + offset].astype(np.uint64)
        order = np.lexsort((digit, group))
        alive, digit, group = alive[order], digit[order], group[order]
        new = np.r_[True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])][:len(alive)]
        group = np.cumsum(new) - 1
        equal = np.bincount(group, minlength=1)[group] > 1
        alive, group = alive[equal], group[equal]
    found = np.zeros(len(places), bool)
    if len(alive):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        least = np.minimum.reduceat(docs[alive], first)
        found[alive] = docs[alive] > np.repeat(least, np.diff(np.r_[first, len(alive)]))
    return found


def _answer_windows(asked: pa.Table, window: int) -> Iterator[tuple[int, bytes]]:
    """For each group, the runs of windows that a smaller document holds too."""
    rows = []
    spans: dict[int, list[np.ndarray]] = {}
    for group, data, *columns, settled in zip(*(asked.column(c).to_pylist() for c in (
            "grp", "stretches", "sizes", "docs", "starts", "settled"))):
        if settled:
            spans.setdefault(group, []).append(np.frombuffer(settled, np.int64).reshape(-1, 2))
        sizes, docs, starts = (np.frombuffer(c, np.int64).tolist() for c in columns)
        at = 0
        for size, doc, start in zip(sizes, docs, starts):
            rows.append((data[at:at + size], doc, group, start))
            at += size
    owner: dict[bytes, int] = {}
    for stretch, doc, _, _ in rows:
        if owner.setdefault(stretch, doc) > doc:
            owner[stretch] = doc
    # A stretch is sorted once, for the smallest document that holds it; for the others it is a repeat.
    stretches = list(owner)
    sizes = np.array([len(s) for s in stretches], np.int64)
    counts = sizes - window + 1
    firsts = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - firsts, counts)
    owners = np.repeat(np.array(list(owner.values()), np.int64), counts)
    found = repeated_windows(b"".join(stretches), places, owners, window)
    runs = {}
    for stretch, first, count in zip(stretches, firsts.tolist(), counts.tolist()):
        held = found[first:first + count]
        if held.any():
            runs[stretch] = np.flatnonzero(np.diff(np.r_[False, held, False].view(np.int8))).reshape(-1, 2)
    for stretch, doc, group, start in rows:
        if owner[stretch] < doc:
            spans.setdefault(group, []).append(np.array([[start, start + len(stretch) - window + 1]]))
        elif stretch in runs:
            spans.setdefault(group, []).append(runs[stretch] + start)
    for group, parts in spans.items():
        yield group, np.concatenate(parts).astype(np.int64).tobytes()


def _cut(texts: Texts, spans: pa.Table) -> Iterator[tuple[int, int, int, int, str, bytes]]:
    """Each text's size, the bytes and the runs removed, and what is left."""
    change = np.zeros(len(texts.data) + 1, np.int32)
    for packed in spans.column("spans").to_pylist():
        starts, ends = np.frombuffer(packed, np.int64).reshape(-1, 2).T
        np.add.at(change, starts, 1)
        np.add.at(change, ends + texts.window - 1, -1)
    removed = np.cumsum(change[:-1]) > 0
    codes = np.frombuffer(texts.data, np.uint8)
    for doc, start, end in zip(texts.docs.tolist(), texts.bounds, texts.bounds[1:]):
        gone = removed[start:end]
        kept = codes[start:end][~gone].tobytes()
        yield (doc, int(end - start), int(gone.sum()), int(np.count_nonzero(np.diff(np.r_[False, gone].view(np.int8)) == 1)),
               hashlib.sha256(kept).hexdigest(), kept)


def _table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    pa.default_memory_pool().release_unused()  # a worker lives on between groups
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES, id_column: str = "doc_id",
                   text_column: str = "text", groups: int | None = None) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts in a smaller document.

    Strings are judged on the input, may overlap and never cross documents.
    Returns one row per input row: the id (a long), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the bytes
    left.  Null text counts as empty and a null id as larger than all others;
    rows with the same id do not repeat each other.
    """
    if window < RUN_BYTES + 1:
        raise ValueError(f"window must be over {RUN_BYTES} bytes")
    spark = docs.sparkSession
    if groups is None:
        size = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
        groups = max(size // GROUP_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n, crowded_runs = groups, CROWDED_RUNS
    last = (1 << 63) - 1
    texts = docs.select(F.pmod(F.xxhash64(id_column), F.lit(n)).cast("int").alias("grp"),
                        F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("doc"),
                        text_bytes(text_column).alias("text")).groupBy("grp")

    schemas = {
        "hashes": "part int, grp int, hashes binary, several binary, runs binary",
        "repeated": "grp int, part int, repeated binary, crowded binary",
        "windows": "part int, grp int, stretches binary, sizes binary, docs binary, starts binary, settled binary",
        "spans": "grp int, spans binary",
        "out": f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    }
    arrow = {name: to_arrow_schema(StructType.fromDDL(schema)) for name, schema in schemas.items()}

    def group_of(table: pa.Table) -> int:
        return table.column("grp")[0].as_py()

    def ask_hashes(held: pa.Table) -> pa.Table:
        return _table(_ask_hashes(Texts(held, window), group_of(held), n), arrow["hashes"])

    def ask_windows(held: pa.Table, answers: pa.Table) -> pa.Table:
        return _table(_ask_windows(Texts(held, window), answers, group_of(held), n), arrow["windows"])

    hashes = texts.applyInArrow(ask_hashes, schemas["hashes"])
    repeated = hashes.groupBy("part").applyInArrow(
        lambda asked: _table(_answer_hashes(asked, crowded_runs), arrow["repeated"]), schemas["repeated"])
    windows = texts.cogroup(repeated.groupBy("grp")).applyInArrow(ask_windows, schemas["windows"])
    spans = windows.groupBy("part").applyInArrow(
        lambda asked: _table(_answer_windows(asked, window), arrow["spans"]), schemas["spans"])
    out = texts.cogroup(spans.groupBy("grp")).applyInArrow(
        lambda held, found: _table(_cut(Texts(held, window), found), arrow["out"]), schemas["out"])
    return out.withColumn(id_column, F.nullif(F.col(id_column), F.lit(last)))
