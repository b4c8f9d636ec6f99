"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can end
its encoding.  Storing that token per prefix makes the table extendable:
appended bytes continue it, and after an edit only the part behind the edit is
computed again.  Walking back from the end gives the encoding.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import regex
from pyspark.sql import DataFrame

from coachlens.llm.shared import map_rows

#: How the rank files split text before it is encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that only ``SPLIT`` itself classifies, not its spelled-out form.
BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")
#: Characters split at a time; a cut before white space never changes the pieces.
CHUNK_CHARS = 1 << 20
#: Entries of a worker's caches; a full cache starts anew.
CACHE_ENTRIES = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of base64 bytes and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def basic_plane_split() -> re.Pattern:
    """``SPLIT`` for text up to U+FFFF, with its character classes spelled out.

    The built-in engine then needs a third of the time for the same pieces.
    """
    plane = "".join(map(chr, range(0x10000)))

    def members(escape: str) -> str:
        runs = (run.group() for run in regex.finditer(f"{escape}+", plane))
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)

    letter, number, space = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


class PrefixEncoder:
    """Encodes bytes with a vocabulary whose ids are merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(split)
        self.basic_split = basic_plane_split() if split == SPLIT else self.split
        #: The two tokens whose merge made each token; a byte is its own halves.
        self.halves = {rank: self._halves(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.halves[rank]:  # merging can reach it
                self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        if len(token) == 1:
            return self.ranks[token], self.ranks[token]
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == 1 << 60:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps these two tokens when their bytes meet.

        Undoes the merges on both sides of the border, latest first, and looks
        for a merge across it that would have come before the one undone.
        """
        before = 1 << 60
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or inner_left != left and left > right:
                before, left = left, inner_left
            else:
                before, right = right + 1, inner_right  # of equal merges, the left one comes first

    def last_tokens(self, data: bytes, table: list[int] | None = None) -> list[int]:
        """The last token of every non-empty prefix of ``data``.

        ``table`` holds the answers for a shorter prefix and is continued in
        place, so appending costs only the new bytes.  To re-encode after an
        edit, pass the table cut off where the edit begins.
        """
        table = [] if table is None else table
        pairs, done = self.pairs, len(table)
        if len(pairs) > 2 * CACHE_ENTRIES:
            pairs.clear()
        skipped = max(0, done - self.longest)
        # The matcher names every token that ends at each byte, in one pass over the bytes.
        for at, (token, size) in self.matcher.iter(data[skipped:].decode("latin-1")):
            end = at + skipped + 1
            if end <= done:
                continue
            if end > size:
                key = table[end - size - 1] << 32 | token
                apart = pairs.get(key)
                if apart is None:
                    apart = pairs[key] = self.stay_apart(table[end - size - 1], token)
                if not apart:
                    continue
            table.append(token)
            done = end
        return table

    def read_back(self, table: list[int]) -> list[int]:
        """The encoding of the bytes that ``table`` covers."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[table[end - 1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is itself a token stays whole."""
        rank = self.ranks.get(piece)
        return [rank] if rank is not None else self.read_back(self.last_tokens(piece))

    def _packed(self, piece: str) -> bytes:
        if len(self.pieces) >= CACHE_ENTRIES:
            self.pieces.clear()
        packed = array("I", self.encode_piece(piece.encode())).tobytes()
        if len(piece) < 64:
            self.pieces[piece] = packed
        return packed

    def encode_packed(self, text: str) -> Iterator[bytes]:
        """The ids of a text as native 32-bit integers, in parts of bounded size."""
        known = self.pieces.get
        for chunk in chunks(text):
            split = self.split if BEYOND_BASIC_PLANE.search(chunk) else self.basic_split
            yield b"".join([known(piece) or self._packed(piece) for piece in split.findall(chunk)])

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [i for part in self.encode_packed(text) for i in array("I", part)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut a long text where white space follows another character.

    No piece holds such a place, so the chunks split as the whole text does.
    """
    place = regex.compile(r"(?<=\S)\s")
    start = 0
    while len(text) - start > size:
        found = place.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode_documents(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text", split: str = SPLIT, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id, ``n_tokens``, ``ids`` (left out on
    request), ``ids_sha256`` over the ids as little-endian 32-bit integers and
    ``decoded_sha256`` over the decoded bytes.  Null text counts as empty.
    ``rank_file`` is read on the driver and sent to the workers; it defaults to
    the English vocabulary in ``TOKENIZER_DIR``.  An empty table gives an empty result.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(PrefixEncoder(read_ranks(path), split))

    def make():
        encoder = shared.value  # one per worker, so its caches outlive a task

        def row(key, text):
            ids_hash, bytes_hash, count, kept = hashlib.sha256(), hashlib.sha256(), 0, []
            for part in encoder.encode_packed(text or ""):
                ids = array("I", part)
                count += len(ids)
                ids_hash.update(part)
                bytes_hash.update(encoder.decode(ids))
                if with_ids:
                    kept.extend(ids)
            found = (key, count, ids_hash.hexdigest(), bytes_hash.hexdigest())
            return (*found, kept) if with_ids else found

        return row

    kind = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), make,
                    f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                    + (", ids array<int>" if with_ids else ""))
