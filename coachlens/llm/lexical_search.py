"""Ranked lexical search of a set of items over all documents.

Only terms of the items matter for a score, so every document is reduced to the
frequencies of those terms.  Documents with equal frequencies and an equal
length norm form a class that is scored once; a class in the ranking then stands
for its members in order of their ids.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coachlens.llm.bpe import chunks
from coachlens.llm.shared import checkpointed, map_rows
from coachlens.llm.spelling import lower_ascii

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 20
#: Items that one pass over the documents ranks for; bounds what is sent to every worker.
ITEMS_PER_PASS = 5_000
#: Classes that are scored in one go.
BLOCK_CLASSES = 128


class Items:
    """The terms of a block of items, as places in a vocabulary and back."""

    def __init__(self, texts: list[str | None]) -> None:
        terms = [Counter(re.findall(TERM, lower_ascii(text or ""))) for text in texts]
        self.places = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
        held = sorted((self.places[term], item, times) for item, own in enumerate(terms) for term, times in own.items())
        place, self.item, self.times = np.array(held, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(place, np.arange(len(self.places) + 1))
        self.count = len(texts)

    def weights(self, documents: int, holding: dict[int, int]) -> np.ndarray:
        """Each term's weight; ``holding`` gives the number of documents with the term at a place."""
        return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                         for i in range(len(self.places))], np.int64)

    def scores(self, norms: np.ndarray, bags: list[bytes], weights: np.ndarray) -> np.ndarray:
        """The score of every class, a row, for every item."""
        sizes = np.array([len(bag) // 8 for bag in bags])
        place, often = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64).T
        row = np.repeat(np.arange(len(bags)), sizes)
        value = weights[place] * (1_000_000_000 * often // (1000 * often + 12 * norms[row]))
        shared = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(shared)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[place] - ends + shared, shared)
        # Sums of whole numbers are exact in doubles up to 2 ** 53.
        return np.bincount(np.repeat(row, shared) * self.count + self.item[at],
                           np.repeat(value, shared) * self.times[at], len(bags) * self.count
                           ).astype(np.int64).reshape(len(bags), self.count)


def term_bags(docs: DataFrame, places: dict[str, int], id_column: str, text_column: str) -> DataFrame:
    """Each document's ``id``, number of terms and ``bag``: (place, frequency) pairs of the terms in ``places``."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def make():
        terms, known = re.compile(TERM), shared.value

        def row(key, text):
            counts = Counter()
            for chunk in chunks(text or ""):
                counts.update(terms.findall(lower_ascii(chunk)))
            held = sorted((known[term], n) for term, n in counts.items() if term in known)
            return key, counts.total(), np.array(held, np.uint32).tobytes()
        return row

    kind = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), make, f"id {kind}, terms long, bag binary")


def _documents_with_terms(bags: DataFrame) -> dict[int, int]:
    """How many documents hold the term at each place; as many rows as the items have terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            place = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)[::2]
            more = np.bincount(place, minlength=len(found))
            more[:len(found)] += found
            found = more
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "documents"])

    counts = bags.select("bag").mapInArrow(run, "place long, documents long")
    return {r.place: r.documents for r in counts.groupBy("place").agg(F.sum("documents").alias("documents")).collect()}


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """The ``top`` best classes of each task for every item; ``classes`` has ``norm, bag, first``."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best: list[list[tuple]] = [[] for _ in range(items.count)]  # highest score first, then smallest id
        kinds = arrow.types
        least = np.zeros(items.count, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_CLASSES):
                part = batch.slice(start, BLOCK_CLASSES)
                norms, bags = part.column("norm").to_numpy(), part.column("bag").to_pylist()
                ids = part.column("first").to_pylist()
                scores = items.scores(norms, bags, weights)
                # Classes come in order of their smallest ids, so a later one of equal score ranks lower.
                for row, item in np.argwhere(scores > least).tolist():
                    score = int(scores[row, item])
                    if score > least[item]:
                        held = best[item]
                        held.append((-score, norms[row], bags[row], ids[row]))
                        held.sort(key=lambda x: x[0])
                        del held[top:]
                        if len(held) == top:
                            least[item] = -held[-1][0]
        rows = [(i, -score, *rest) for i, held in enumerate(best) for score, *rest in held]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], schema=arrow)

    kind = classes.schema["first"].dataType.simpleString()
    schema = f"item long, score long, norm long, bag binary, first {kind}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return classes.sortWithinPartitions("first").mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                   id_column: str = "doc_id", text_column: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best-matching documents of every item.

    Returns the item id, ``rank`` from 1, the document id and ``score``; equal
    scores rank by ascending document id.  Only documents with a score above 0
    appear.  Null texts have no terms, on either side; an item without terms,
    or an empty table, gives no rows.  Rows that repeat an item id are ranked
    each for itself.  Documents whose id is null are counted but not ranked.
    """
    found = None
    for block in batched(items.select(item_id, item_text).toLocalIterator(), ITEMS_PER_PASS):
        names = docs.sparkSession.createDataFrame(
            [(i, row[0]) for i, row in enumerate(block)],
            f"item long, `{item_id}` {items.schema[item_id].dataType.simpleString()}")
        ranked = _rank_block(docs, Items([row[1] for row in block]), id_column, text_column, top)
        ranked = ranked.join(F.broadcast(names), "item").select(
            item_id, "rank", F.col("id").alias(id_column), "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select(item_id).join(docs.select(id_column).limit(0)).select(
            item_id, F.lit(0).alias("rank"), id_column, F.lit(0).cast("long").alias("score"))
    return found


def _rank_block(docs: DataFrame, items: Items, id_column: str, text_column: str, top: int) -> DataFrame:
    bags = checkpointed(term_bags(docs, items.places, id_column, text_column).where("terms > 0"))
    documents, terms = bags.agg(F.count("*"), F.sum("terms")).first()
    norm = F.expr(f"75 + (25 * terms * {documents}L) div {terms or 1}L")
    weights = items.weights(documents, _documents_with_terms(bags))
    bags = bags.where("id is not null and octet_length(bag) > 0").select("id", norm.alias("norm"), "bag")
    classes = bags.groupBy("norm", "bag").agg(F.min("id").alias("first"))

    by_item = Window.partitionBy("item")
    chosen = checkpointed(_best_classes(classes, items, weights, top).withColumn(
        "place", F.row_number().over(by_item.orderBy(F.desc("score"), "first"))).where(F.col("place") <= top))
    # At most ``top`` classes for each item, so their hashes are few; a hash only selects, bags decide.
    keys = chosen.select(F.xxhash64("norm", "bag").alias("key")).distinct()
    members = (bags.withColumn("key", F.xxhash64("norm", "bag")).join(F.broadcast(keys), "key", "left_semi")
               .withColumn("place", F.row_number().over(Window.partitionBy("norm", "bag").orderBy("id")))
               .where(F.col("place") <= top).drop("place", "key"))
    return (chosen.select("item", "score", "norm", "bag").join(members, ["norm", "bag"])
            .withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), "id")))
            .where(F.col("rank") <= top).select("item", "rank", "id", "score"))
