"""Near-duplicate documents by MinHash.

A document is its set of distinct word shingles.  The smallest values of many
hash functions over the set form its signature; documents that agree on a
whole band of it are candidates.  Signatures rule out most of these, the full
sets confirm the rest, and connected components of the confirmed links are
found by alternating large-star and small-star steps.

A group of near copies never becomes all its pairs.  Each document is checked
against one partner at a time, which joins large groups together after a few
turns; only documents that are still apart are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.llm.shared import checkpointed, map_rows, written

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
#: A pair at the least similarity shares no band with a probability of 5 in a million.
BANDS, BAND_ROWS = 32, 4
#: Signatures agree on fewer values than this, for a pair at the least
#: similarity, with a probability of less than 1 in a million.
LEAST_AGREEING = 0.55
#: Documents of a bucket that one task compares with as many others.
BLOCK_ROWS = 500
#: Turns with one partner each go on while they link this share of the documents compared.
LEAST_JOINED = 0.1
#: Partners of a document that are checked before those it has been joined with are left out.
COMPARED_AT_ONCE = 16
#: Bytes that are hashed at a time; cuts fall on white space.
CHUNK_BYTES = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, CHUNK_BYTES // 8), _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES // 8)


def _chunks(data: bytes) -> Iterator[np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    start = 0
    while len(codes) - start > len(_UP):
        blank = np.flatnonzero(_SPACE[codes[start:start + len(_UP)]])
        if not len(blank):  # a word longer than a chunk
            blank = np.flatnonzero(_SPACE[codes[start:]])
            if not len(blank):
                break
            blank = blank[:1]
        yield codes[start:start + blank[-1] + 1]
        start += int(blank[-1]) + 1
    yield codes[start:]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word, with A to Z in lower case; words end at ASCII white space."""
    out = []
    for codes in _chunks(text.encode().translate(_LOWER)):
        up, down = (_UP, _DOWN) if len(codes) <= len(_UP) else (
            _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 1 << 64), len(codes)))
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[codes], True].view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)])]
        out.append(_mixed((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(out)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's distinct shingles as sorted hashes; a shorter text is one shingle."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return np.unique(_mixed(out))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the set."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = shingles[start:start + 4096] * _FACTORS[:, None] >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=1))
    return least


def sketch_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``id, n_shingles, digest`` of the set, ``bands`` and ``signature``.

    The digest is null for a text without words.  The signature keeps one byte of each minimum.
    """
    def make():
        def row(key, text):
            shingles = shingle_set(text, words)
            if not len(shingles):
                return key, 0, None, None, None
            least = signature(shingles)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - (1 << 63)
                     for i, band in enumerate(least.reshape(BANDS, BAND_ROWS))]
            return (key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands,
                    (least & np.uint64(255)).astype(np.uint8).tobytes())
        return row

    kind = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), make,
                    f"id {kind}, n_shingles long, digest binary, bands array<long>, signature binary")


def confirm(pairs: DataFrame, texts: DataFrame, least_percent: int = LEAST_PERCENT,
            words: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough; ``texts`` has ``id, text``."""
    def make():
        last = [None, None]

        def row(a, b, text_a, text_b):
            if last[0] != b:
                last[:] = b, shingle_set(text_b, words)
            first, second = shingle_set(text_a, words), last[1]
            both = len(np.intersect1d(first, second, assume_unique=True))
            return a, b, 100 * both >= least_percent * (len(first) + len(second) - both)
        return row

    rows = (pairs.join(texts, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("text_a"))
            .join(texts, F.col("b") == F.col("id")).select("a", "b", "text_a", F.col("text").alias("text_b")))
    kind = texts.schema["id"].dataType.simpleString()
    return map_rows(rows, make, f"a {kind}, b {kind}, linked boolean").where("linked").select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    Alternates large-star (larger neighbours move to the smallest neighbour)
    and small-star (smaller neighbours do) until nothing changes; every id
    then points straight at the smallest one of its component.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        """``edges`` has ``u > v``; so has the result."""
        near = edges.select("u", "v")
        if large:
            near = near.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = checkpointed(near.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("centre"), F.least("u", "m").alias("m")))
        moved = near.join(least, F.col("u") == F.col("centre"))
        if large:
            moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                least.select(F.col("centre").alias("u"), F.col("m").alias("v")))
        return moved.where("u > v").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u > v").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = written(star(checkpointed(star(edges, large=True)), large=False))
    ends = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return ends.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _by_unit(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to the rows of each ``unit``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            held = pa.Table.from_batches([batch])
            rest = held if rest is None else pa.concat_tables([rest, held])
            units = rest.column("unit").to_numpy()
            cuts = np.flatnonzero(units[1:] != units[:-1]) + 1
            for start, end in zip([0, *cuts], cuts):
                yield compare(rest.slice(start, end - start))
            rest = rest.slice(cuts[-1] if len(cuts) else 0)
        if rest is not None and rest.num_rows:
            yield compare(rest)

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def _partners(rows: DataFrame) -> DataFrame:
    """Which documents of each unit may be similar but are still in different components.

    ``rows`` has ``unit, side, id, component, band, bands, signature``.  Rows
    on side 0 are compared with those on side 1, or with each other if there
    are none; a pair counts only in the first band it shares.  Returns ``unit,
    id, component, partners`` with each pair under one of its two documents.
    """
    def compare(unit: pa.Table) -> pa.RecordBatch:
        ids, component, side = (unit.column(c).to_numpy() for c in ("id", "component", "side"))
        signs = np.array([np.frombuffer(s, np.uint8) for s in unit.column("signature").to_pylist()])
        earlier = np.array(unit.column("bands").to_pylist(), np.int64)[:, :unit.column("band")[0].as_py()]
        left, right = (np.flatnonzero(side == s) for s in (0, 1))
        found: dict[int, np.ndarray] = {}
        for i in left:
            other = right if len(right) else left[left > i]
            other = other[component[other] != component[i]]
            other = other[(signs[other] == signs[i]).sum(axis=1) >= LEAST_AGREEING * signs.shape[1]]
            other = other[~(earlier[other] == earlier[i]).any(axis=1)]
            if len(other):
                found[int(i)] = ids[other]
                for j in other.tolist():
                    found.setdefault(j, ids[:0])
        rows = list(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), unit.column("unit")[0].as_py())), pa.array(ids[rows]),
             pa.array(component[rows]), pa.array(list(found.values()), pa.list_(pa.int64()))],
            ["unit", "id", "component", "partners"])

    return _by_unit(rows, compare, "unit long, id long, component long, partners array<long>")


def _confirm_partners(rows: DataFrame, least_percent: int, words: int) -> DataFrame:
    """Links ``a, b`` between the components of documents whose full sets are similar enough.

    ``rows`` has ``unit, id, component, partners, text``.  Pairs exist only
    within a task.  Components that a unit has joined are not compared again,
    so it returns fewer links than it has documents.
    """
    def compare(unit: pa.Table) -> pa.RecordBatch:
        ids, component, texts = (unit.column(c).to_pylist() for c in ("id", "component", "text"))
        of, text_of = dict(zip(ids, component)), dict(zip(ids, texts))
        joined, sets, found = {c: c for c in component}, {}, []

        def top(key: int) -> int:
            while joined[key] != key:
                key = joined[key]
            return key

        def shingles(key: int) -> np.ndarray:
            if key not in sets:
                sets[key] = shingle_set(text_of.pop(key), words)
            return sets[key]

        for one, partners in zip(ids, unit.column("partners").to_pylist()):
            while partners := [i for i in partners or () if top(of[i]) != top(of[one])]:
                few, partners = partners[:COMPARED_AT_ONCE], partners[COMPARED_AT_ONCE:]
                own, other = shingles(one), list(map(shingles, few))
                sizes, every = np.array([len(s) for s in other]), np.concatenate(other)
                shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                both = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes) - sizes)
                linked = 100 * both >= least_percent * (len(own) + sizes - both)
                for i, link in zip(few, linked.tolist()):
                    if link and top(of[i]) != top(of[one]):
                        found.append((of[one], of[i]))
                        joined[top(of[i])] = top(of[one])
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _by_unit(rows, compare, "a long, b long")


def _relabelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` replaced by the smallest one that ``links`` lead to."""
    moved = components(links).select(F.col("id").alias("old"), F.col("component").alias("new"))
    return checkpointed(rows.join(checkpointed(moved), F.col("component") == F.col("old"), "left").select(
        *[c for c in rows.columns if c != "component"], F.coalesce("new", "component").alias("component")))


def _still_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, labelled, of the buckets that hold more than one component."""
    labelled = checkpointed(members.join(labels, "node").select("bucket", "band", "node", "component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return checkpointed(labelled.join(checkpointed(split.where("low < high").select("bucket")), "bucket"))


def _links_to_centres(apart: DataFrame, texts: DataFrame, turn: int, least_percent: int,
                      words: int) -> tuple[DataFrame, int]:
    """Links between the components of documents and of one partner each, and how many documents had one.

    Every turn another member is the centre of a bucket.  A document's
    partner is the centre of another component that it shares most buckets with.
    """
    member = F.struct(F.col("node").alias("b"), F.col("component").alias("to"))
    centres = apart.groupBy("bucket").agg(F.min_by(member, F.xxhash64("node", F.lit(turn))).alias("centre"))
    best = checkpointed(
        apart.join(checkpointed(centres.select("bucket", "centre.*")), "bucket").where("component <> to")
        .groupBy(F.col("node").alias("a"), "component", "b", "to").count()
        .groupBy("a", "component").agg(F.max_by(F.struct("b", "to"), F.struct("count", -F.col("b"))).alias("partner"))
        .select("a", "component", "partner.*"))
    linked = confirm(best.select("a", "b"), texts, least_percent, words).select(F.col("a").alias("linked"))
    return checkpointed(best.join(linked, F.col("a") == F.col("linked"), "left_semi").select(
        F.col("component").alias("a"), F.col("to").alias("b"))), best.count()


def _units(apart: DataFrame) -> DataFrame:
    """Deal the members of each bucket into units in which all pairs of different components meet.

    A bucket's largest component is cut into blocks, and so is the rest; each
    block of the rest meets every block.  So a few strangers among many copies
    are copied, not the copies.  Returns ``unit, side, band, node, component``.
    """
    sizes = apart.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("large"),
        (F.sum("count") - F.max("count")).alias("small"))
    large, small = (F.ceil(F.col(c) / BLOCK_ROWS).cast("int") for c in ("large", "small"))
    is_main = F.col("component") == F.col("main")
    rows = (apart.join(checkpointed(sizes), "bucket").withColumns({"large": large, "small": small})
            .withColumn("own", F.pmod(F.xxhash64("node"), F.when(is_main, F.col("large")).otherwise(F.col("small")))))

    def meet(kind: int, first, second, side):
        return F.struct(F.xxhash64("bucket", F.lit(kind), first, second).alias("unit"), side.cast("int").alias("side"))

    def each(count: str, unit):
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1), unit)

    copies = F.when(is_main, each("small", lambda i: meet(0, F.col("own"), i, F.lit(1)))).otherwise(F.concat(
        each("large", lambda i: meet(0, i, F.col("own"), F.lit(0))),
        each("small", lambda i: meet(1, F.least("own", i), F.greatest("own", i), F.col("own") > i))))
    return rows.select("band", "node", "component", F.explode(copies).alias("place")).select(
        "place.*", "band", "node", "component")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least_percent: int = LEAST_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``least_percent`` or more.

    Returns one row per input row: the id (a long), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that one).  A text shorter than a shingle is one shingle; null or a
    text without words has none and is linked with nothing.  Rows with a null
    id are compared with nothing and kept.
    """
    sketches = checkpointed(sketch_documents(docs, id_column, text_column, words))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    # Equal sets are one node, the smallest id of theirs.
    nodes = checkpointed(sketches.where("digest is not null and id is not null")
                         .groupBy("digest").agg(F.min("id").alias("node")))
    held = (sketches.select("id", "bands", "signature").where("bands is not null")
            .join(nodes.select("node"), F.col("id") == F.col("node")).dropDuplicates(["node"]))
    buckets = held.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = checkpointed(buckets.groupBy("bucket").count().where("count > 1").select("bucket"))
    members = checkpointed(buckets.join(shared, "bucket"))

    labels = nodes.select("node", F.col("node").alias("component"))
    apart, turn = _still_apart(members, labels), 0
    while True:
        links, compared = _links_to_centres(apart, texts, turn, least_percent, words)
        found = links.count()
        if found:
            labels = _relabelled(labels, links)
            apart = _still_apart(apart.drop("component"), labels)
        if found < LEAST_JOINED * compared or not compared:
            break
        turn += 1
    rows = _units(apart).join(held.select(F.col("node").alias("id"), "bands", "signature"), F.col("node") == F.col("id"))
    partners = checkpointed(_partners(rows.drop("node")))
    links = checkpointed(_confirm_partners(partners.join(texts, "id"), least_percent, words))
    if links.take(1):
        labels = _relabelled(labels, links)

    grouped = checkpointed(nodes.join(labels, "node").select("digest", "component"))
    out = sketches.select("id", "n_shingles", "digest").join(grouped, "digest", "left")
    component = F.when(F.col("id").isNull(), F.col("id")).otherwise(F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
