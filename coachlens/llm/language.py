"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a text, the most frequent
first.  A document is given the language whose profile is nearest by
out-of-place distance: the sum, over the document's n-grams, of how far each
one's rank lies from its rank in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlens.llm.shared import map_rows, slices

#: N-grams in a profile, and so the largest distance of a single one.
PROFILE_SIZE = 400
MAX_GRAM = 3
UNKNOWN = "und"
#: Characters that are counted at a time; a cut acts as white space.
CHUNK_CHARS = 1 << 20


def _letter_table() -> np.ndarray:
    """For each code point, its lower-case letter, or a space for anything else."""
    table = np.full(0x110000, 32, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_LETTERS: list[np.ndarray] = []


def letters(text: str) -> np.ndarray:
    """The text's letters in lower case, each run of other characters as one space."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    codes = _LETTERS[0][np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    blank = codes == 32
    return codes[np.r_[True, ~(blank[1:] & blank[:-1])]]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of up to three letters as packed integers, and their counts."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, max(len(text), 1), CHUNK_CHARS):
        codes = letters(text[start:start + CHUNK_CHARS])
        grams, packed = [codes[codes != 32]], codes
        for size in range(1, MAX_GRAM):
            packed = packed[:-1] | codes[size:] << 21 * size
            grams.append(packed)
        kept.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(kept) == 1:
        return kept[0]
    return add_counts(*(np.concatenate(part) for part in zip(*kept)))


def add_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal n-grams."""
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def language_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                      profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Rank the most frequent n-grams of each language: ``lang, gram, rank``.

    Counts cover every text with a language.  Equal counts rank by n-gram.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(language: str) -> tuple[np.ndarray, np.ndarray]:
            totals[language] = [add_counts(*(np.concatenate(part) for part in zip(*totals[language])))]
            return totals[language][0]

        for batch in batches:
            for part in slices(batch):
                by_language: dict[str, list[str]] = {}
                for language, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    by_language.setdefault(language, []).append(text)
                for language, texts in by_language.items():
                    totals.setdefault(language, []).append(gram_counts("\n".join(texts)))
                    if len(totals[language]) > 16:
                        merged(language)
        for language in totals:
            grams, counts = merged(language)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    counts = (labelled.select(F.col(language_column).cast("string").alias("lang"), text_column)
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # A limit on the row number itself lets every task drop what cannot be among the first before the shuffle.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("place", place).where(F.col("place") <= profile_size).select(
        "lang", "gram", (F.col("place") - 1).alias("rank"))


class ProfileTable:
    """Language profiles laid out for comparison with documents."""

    def __init__(self, rows: list[tuple[str, int, int]], profile_size: int) -> None:
        self.languages = sorted({language for language, _, _ in rows})
        self.size = profile_size
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.ranks = np.full((len(self.grams) + 1, max(1, len(self.languages))), -1, np.int64)
        column = {language: i for i, language in enumerate(self.languages)}
        for language, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), column[language]] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its share of the largest distance."""
        grams, counts = gram_counts(text or "")
        if not self.languages or not len(grams) or grams[0] > 0x10FFFF:
            return UNKNOWN, 0.0
        order = np.lexsort((grams, -counts))[:self.size]
        at = np.searchsorted(self.grams, grams[order])
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == grams[order][known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, abs(ranks - np.arange(len(order))[:, None]))
        distance = away.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(order))


def identify_language(docs: DataFrame, profiles: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", profile_size: int = PROFILE_SIZE,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Predict the language of each whole text.

    Returns one row per input row: the ``keep`` columns (by default the id),
    ``lang_pred`` and ``score``.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when no language was learned.  Of equally near languages the first by
    name wins.  ``profiles`` has at most ``profile_size`` rows a language,
    which bounds what is sent to the workers.
    """
    table = ProfileTable([tuple(row) for row in profiles.select("lang", "gram", "rank").collect()], profile_size)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def make():
        nearest = shared.value.nearest
        return lambda text, *kept: (*kept, *nearest(text))

    kept = [id_column] if keep is None else list(keep)
    inputs = docs.select(F.col(text_column).alias("__text"), *kept)
    return map_rows(inputs, make, "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
                    + "lang_pred string, score double")


def held_out(id_column: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a row belongs to the part that no profile may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))
