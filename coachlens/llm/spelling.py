"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Two words are one edit apart exactly when their common prefix and common suffix
together reach the longer word's length minus one.  Blocks of words, as padded
matrices of code points, are compared with each other densely, a column at a
time.  An edit leaves the front or the back half of a word as it was, so only
blocks of words that share such a half are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.llm.bpe import chunks
from coachlens.llm.shared import checkpointed, slices

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
LEAST_RATIO = 2
#: Letters of one block; a block of short words has about a thousand of them.
BLOCK_LETTERS = 10_000
#: Words of small groups that are compared in one go.
BATCH_WORDS = 256
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def lower_ascii(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.lower() if text.isascii() else text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, text_column: str = "text", pattern: str = WORD,
                least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct words of all texts, A to Z in lower case, and how often each occurs: ``word, n``.

    Shorter and rarer words are left out.  Null texts have no words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= least_letters}
            return pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    for chunk in chunks(text or ""):
                        counts.update(words.findall(lower_ascii(chunk)))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(text_column).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _matrix(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    wide = np.array(words)
    codes = wide.view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def _common(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``first`` with every row of ``second``."""
    same = np.ones((len(first), len(second)), bool)
    length = np.zeros(same.shape, np.int32 if first.shape[1] > 255 else np.uint8)
    for k in range(first.shape[1]):
        same &= first[:, k, None] == second[None, :, k]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[str], shorter: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Which of the distinct ``words`` are one edit apart, as a square matrix.

    A row stands for its word in the comparison of words of ``shorter``
    letters with each other and with those one letter longer, by front or
    (``back``) by back halves.  A pair that shares its front half counts only
    there.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    front = _common(*[_matrix(words)] * 2)
    end = _common(*[_matrix([w[::-1] for w in words])] * 2)
    longer = np.maximum(sizes[:, None], sizes[None, :])
    near = front.astype(np.int64) + end >= longer - 1
    near &= (sizes[:, None] == shorter[:, None]) | (sizes[None, :] == shorter[:, None])
    near &= ~back[:, None] | (front < (shorter // 2)[:, None])
    np.fill_diagonal(near, False)
    return near


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one edit away from each, and the most frequent of them.

    ``words`` has distinct ``word`` and ``n``.  Returns ``word, n_near,
    best_n, best`` for the words that have such neighbours; of equally
    frequent ones the first in code-point order is the best.  Pairs exist only
    within a task.
    """
    size = F.length("word")

    def half(shorter, back: bool):
        kept = shorter - F.floor(shorter / 2) if back else F.floor(shorter / 2)
        part = F.substring("word", size - kept + 1, kept) if back else F.substring("word", F.lit(1), kept)
        return F.struct(shorter.cast("int").alias("shorter"), F.lit(back).alias("back"), part.alias("half"))

    placed = words.select("word", "n", F.explode(F.array(
        *[half(shorter, back) for shorter in (size, size - 1) for back in (False, True)])).alias("place"))
    placed = placed.select("word", "n", "place.*")
    groups = checkpointed(placed.groupBy("shorter", "back", "half").agg(F.count("*").alias("members"))
                          .where("members > 1"))
    # A large group is cut into blocks, and every two blocks meet in a unit of their own.
    blocks = F.ceil(F.col("members") * F.greatest("shorter", F.lit(1)) / BLOCK_LETTERS).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    units = (placed.join(groups, ["shorter", "back", "half"]).withColumn("blocks", blocks).withColumn("own", own)
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("shorter", "back", "half", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("unit"), "own", (F.col("own") != F.col("other")).alias("apart"), "shorter", "back",
                     "word", "n"))

    def compare(part: pa.Table) -> pa.RecordBatch:
        unit, own, apart, shorter, back, _, n = (c.to_numpy() for c in part.columns)
        texts = part.column("word").to_pylist()
        near = near_pairs(texts, shorter, back) & (unit[:, None] == unit[None, :])
        near &= ~apart[:, None] | (own[:, None] != own[None, :])
        one, other = np.nonzero(near)
        order = np.lexsort((np.array(texts), -n))  # most frequent first
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        best = np.full(len(texts), len(texts))
        np.minimum.at(best, one, rank[other])
        found = np.flatnonzero(best < len(texts))
        partner = order[best[found]]
        return pa.RecordBatch.from_arrays(
            [pa.array([texts[i] for i in found], pa.string()), pa.array(np.bincount(one, minlength=len(texts))[found]),
             pa.array(n[partner]), pa.array([texts[i] for i in partner], pa.string())],
            ["word", "n_near", "best_n", "best"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rest = new if rest is None else pa.concat_tables([rest, new])
            yield from ready(rest := rest.combine_chunks(), False)
            rest = rest.slice(whole(rest))
        if rest is not None and rest.num_rows:
            yield from ready(rest, True)

    def whole(rows: pa.Table) -> int:
        """Rows up to the last unit, which may go on in the next batch."""
        units = rows.column("unit").to_numpy()
        return int(np.flatnonzero(units != units[-1])[-1]) + 1 if len(units) and units[0] != units[-1] else 0

    def ready(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        """Compare whole units, small ones together."""
        units = rows.column("unit").to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        cuts = cuts if last else cuts[:-1]
        sizes = np.cumsum(np.r_[0, rows.column("shorter").to_numpy()])
        start = 0
        for before, end in zip(cuts, cuts[1:]):
            if before > start and (end - start > BATCH_WORDS or sizes[end] - sizes[start] > BLOCK_LETTERS):
                yield compare(rows.slice(start, before - start))
                start = before
        if cuts[-1] > start:
            yield compare(rows.slice(start, cuts[-1] - start))

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (units.repartition(tasks, "unit").sortWithinPartitions("unit")
             .mapInArrow(run, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("found")).select(
        "word", "n_near", (-F.col("found.less")).alias("best_n"), "found.best")


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: ``word, root`` for every row of ``word, form``.

    Each step doubles the forms that are skipped.  A form is more frequent
    than its word, so there are no circles.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        found = checkpointed(found)
        further = found.select(F.col("word").alias("passed"), F.col("root").alias("next"))
        found = found.join(further, F.col("root") == F.col("passed"), "left")
        if not found.where("next is not null").take(1):
            return found.select("word", "root")
        found = found.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """The usual form of every word.

    ``words`` has distinct ``word`` and ``n``, how often it occurs.  Returns
    ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent
    word one edit away if it occurs at least ``least_ratio`` (2 or more) times
    as often, else null; ``root`` is where the forms lead in the end, the word
    itself without a form.  An empty table gives an empty result.
    """
    words = checkpointed(words.select("word", "n"))
    near = near_words(words).withColumnRenamed("word", "near_word")
    chosen = F.col("best_n") >= least_ratio * F.col("n")
    found = checkpointed(words.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", F.when(chosen, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best_n")).alias("form_n")))
    last = roots(found.where("form is not null")).withColumnRenamed("word", "rooted")
    return found.join(last, F.col("word") == F.col("rooted"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
