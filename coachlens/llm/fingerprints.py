"""Document fingerprints that can be subtracted.

A fingerprint is an invertible Bloom lookup table over digests of a text's
paragraphs.  Subtracting two of them leaves only the digests in which the
texts differ; peeling cells that hold a single digest then recovers these.
If too many differ for the table's size, larger tables are tried.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from coachlens.llm.shared import map_columns

#: Cells of the stored fingerprint; each retry takes ``GROWTH`` times as many.
CELLS = 12
GROWTH = 4
#: A paragraph is a line; longer ones are cut after each sentence and after six words.
PARAGRAPH = re.compile(r"(?:\S*[^\s.!?][^\S\n]+){0,5}\S+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def digests(text: str) -> np.ndarray:
    """One 64-bit digest per paragraph; its repeats count as further paragraphs."""
    seen = Counter(PARAGRAPH.findall(text))
    hashed = xxhash.xxh3_64_intdigest
    # The line end keeps a repeat's number apart from the text; a digest that occurred twice could not be peeled.
    return np.unique(np.array([hashed(f"{turn}\n{part}" if turn else part) for part, n in seen.items()
                               for turn in range(n)], np.uint64))


def _mixed(keys: np.ndarray, which: int) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(31)) * _MIX[which]
    return keys ^ keys >> np.uint64(32)


class Sketches:
    """The tables of many texts, one per row.

    Each cell holds how many digests fell there, their XOR and the XOR of
    their checks.
    """

    def __init__(self, texts: Sequence[np.ndarray], cells: int = CELLS) -> None:
        self.counts = np.zeros((len(texts), cells), np.int64)
        self.keys = np.zeros((len(texts), cells), np.uint64)
        self.checks = np.zeros((len(texts), cells), np.uint64)
        if texts:
            self.add(np.repeat(np.arange(len(texts)), [len(keys) for keys in texts]), np.concatenate(texts), 1)

    def add(self, rows: np.ndarray, keys: np.ndarray, signs: np.ndarray | int) -> None:
        """Put digests into their rows, or with sign -1 take them out.

        Each digest goes to one cell in every third of its row.
        """
        cells = self.counts.shape[1]
        third, check = cells // 3, _mixed(keys, 3)
        for part in range(3):
            at = rows * cells + part * third + (_mixed(keys, part) % np.uint64(third)).astype(np.int64)
            np.add.at(self.counts.reshape(-1), at, signs)
            np.bitwise_xor.at(self.keys.reshape(-1), at, keys)
            np.bitwise_xor.at(self.checks.reshape(-1), at, check)

    def __sub__(self, other: Sketches) -> Sketches:
        left = Sketches([])
        left.counts = self.counts - other.counts
        left.keys = self.keys ^ other.keys
        left.checks = self.checks ^ other.checks
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover the digests that are left: their rows, themselves and their signs.

        The fourth array marks the rows that hold too many to recover.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            rows, cells = np.nonzero((abs(self.counts) == 1) & (_mixed(self.keys, 3) == self.checks))
            if not len(rows):
                break
            keys, signs = self.keys[rows, cells], self.counts[rows, cells]
            order = np.lexsort((keys, rows))
            rows, keys, signs = rows[order], keys[order], signs[order]
            first = np.r_[True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])]
            found.append((rows[first], keys[first], signs[first]))
            self.add(rows[first], keys[first], -signs[first])
        failed = self.counts.any(axis=1) | self.keys.any(axis=1)
        return *(np.concatenate(part) for part in zip(*found)), failed

    def __getitem__(self, row: int) -> str:
        """One text's fingerprint in base64."""
        return base64.b64encode(self.counts[row].astype("<i4").tobytes() + self.keys[row].astype("<u8").tobytes()
                                + self.checks[row].astype("<u8").tobytes()).decode()


def differing(first: Sequence[np.ndarray], second: Sequence[np.ndarray],
              cells: int = CELLS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts, the digests that only the first and only the second has.

    Pairs whose differences do not fit are sketched again in larger tables.
    """
    out: list = [None] * len(first)
    todo = np.arange(len(first))
    while len(todo):
        left = Sketches([first[i] for i in todo], cells) - Sketches([second[i] for i in todo], cells)
        rows, keys, signs, failed = left.peel()
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(len(todo) + 1))
        for i, start, end in zip(range(len(todo)), ends, ends[1:]):
            if not failed[i]:
                own = order[start:end]
                out[todo[i]] = keys[own][signs[own] > 0], keys[own][signs[own] < 0]
        todo, cells = todo[failed], cells * GROWTH
    return out


def likeness(first: Sequence[np.ndarray], second: Sequence[np.ndarray]) -> list[float]:
    """For each pair, shared paragraphs as a part of all distinct ones; 1 if neither has any."""
    out = []
    for keys, (only_first, only_second) in zip(first, differing(first, second)):
        shared = len(keys) - len(only_first)
        everything = len(keys) + len(only_second)
        out.append(shared / everything if everything else 1.0)
    return out


def compare_versions(texts: DataFrame, text_column: str, versions: Sequence[str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprint a text and compare it with other versions in the same row.

    Returns one row per input row: the ``keep`` columns, ``fingerprint``, and
    for each version ``<version>_fingerprint`` and ``near_<version>``, the
    likeness of the two from 0 to 1.  Null counts as empty; equal texts have
    equal fingerprints.
    """
    def compare(*columns: list) -> list[list]:
        own = [digests(text or "") for text in columns[len(keep)]]
        prints = Sketches(own)
        out = [*columns[:len(keep)], [prints[i] for i in range(len(own))]]
        for column in columns[len(keep) + 1:]:
            other = [digests(text or "") for text in column]
            prints = Sketches(other)
            out += [[prints[i] for i in range(len(other))], likeness(own, other)]
        return out

    kept = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in keep)
    return map_columns(texts.select(*keep, text_column, *versions), lambda: compare, kept + "fingerprint string" + "".join(
        f", `{v}_fingerprint` string, `near_{v}` double" for v in versions))
