import random
from collections import Counter, defaultdict

import pyarrow as pa

from coachlens.llm import exact_dedup, near_dedup, repeats
from tests.llm.texts import ODD, documents, prose


def test_exact_duplicates_keep_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 0.05)
    texts = ODD + [prose(3, 400)] * 150 + [prose(3, 400)[:-1] + c for c in "ab"] + [prose(4, 900), prose(4, 900)]
    rows = exact_dedup.exact_duplicates(documents(spark, texts), block_bytes=64).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert {tuple(r) for r in rows} == {
        (i, max(same), len(same), i == max(same)) for same in groups.values() for i in same}


def test_exact_duplicates_count_repeated_rows_and_take_an_empty_table(spark):
    docs = documents(spark, ["a", "a", "b"])
    rows = exact_dedup.exact_duplicates(docs.union(docs.where("doc_id = 2"))).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def near_by_brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    smallest = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and smallest[i] != smallest[j] and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return {(i, len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    """A large group with edits of every size, so that blocks, stars and chains all occur."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    pick, base = random.Random(5), prose(9, 120).split()
    copies = []
    for _ in range(70):
        words = base.copy()
        for _ in range(pick.randrange(9)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(999)}"
        copies.append(" ".join(words))
    texts = ODD + copies + copies[:5] + [copies[0].upper()] + [prose(i, 60) for i in range(20)]
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {tuple(r) for r in rows} == near_by_brute_force(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_chunks(monkeypatch):
    text = prose(2, 500) + " " + "z" * 300 + " end"
    whole = near_dedup.word_hashes(text)
    monkeypatch.setattr(near_dedup, "_UP", near_dedup._UP[:100])
    assert whole.tolist() == near_dedup.word_hashes(text).tolist() and len(whole) == 502


def repeats_by_brute_force(texts, window=50):
    first, out = {}, {}
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for at in range(len(text) - window + 1):
            first.setdefault(text[at:at + window], i)
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if first[text[at:at + window]] < i:
                gone[at:at + window] = b"\1" * window
        out[i] = bytes(c for c, g in zip(text, gone) if not g)
    return out


def test_repeats_match_all_windows(spark):
    shared = prose(7, 30)
    texts = ODD + [shared, prose(11, 40) + shared[:49] + "|", "é" + shared[3:53], "a" * 300, "b" + "a" * 120 + "b",
                   shared + shared, prose(12, 50) + shared + prose(13, 9), shared[20:90] + shared[60:140]]
    rows = repeats.remove_repeats(documents(spark, texts), groups=5).collect()
    expected = repeats_by_brute_force(texts)
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert all(r.n_bytes - r.n_removed == len(expected[r.doc_id]) for r in rows)
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_repeats_around_a_frequent_phrase_match_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_RUNS", 8)
    texts = [prose(i % 50, 9) + prose(99, 12) + prose(i % 40, 9) for i in range(120)] + ["a" * 200, None]
    rows = repeats.remove_repeats(documents(spark, texts), groups=5).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == repeats_by_brute_force(texts)


def test_windows_around_a_frequent_phrase_are_spread_over_the_tasks():
    def by(column, names, rows):
        tables = defaultdict(list)
        for row in rows:
            tables[row[names.index(column)]].append(row)
        return {key: pa.table(dict(zip(names, map(list, zip(*held))))) for key, held in tables.items()}

    parts, phrase = 40, prose(99, 12)
    groups = [repeats.Texts(pa.table({"doc": range(g, 400, 4), "text": [
        (prose(i, 9) + phrase + prose(i + 400, 9)).encode() for i in range(g, 400, 4)]}), 50) for g in range(4)]
    asked = by("part", ["part", "grp", "hashes", "several", "runs"],
               [row for g, texts in enumerate(groups) for row in repeats._ask_hashes(texts, g, parts)])

    def largest_part(crowded_runs):
        answers = by("grp", ["grp", "part", "repeated", "crowded"],
                     [row for table in asked.values() for row in repeats._answer_hashes(table, crowded_runs)])
        windows = Counter()
        for g, texts in enumerate(groups):
            for part, _, stretches, sizes, *_ in repeats._ask_windows(texts, answers[g], g, parts):
                windows[part] += len(stretches) - 49 * (len(sizes) // 8)
        return max(windows.values()) / sum(windows.values())

    assert 3 * largest_part(10) < largest_part(1_000_000)


def test_joined_components_are_not_linked_again(spark):
    """Near copies in components of their own give fewer links than documents, not all their pairs."""
    def links(copies):
        base = prose(8, 200)
        rows = [(1, i, i, list(range(i)), f"{base} end{i}") for i in range(copies)]
        units = spark.createDataFrame(rows, "unit long, id long, component long, partners array<long>, text string")
        return near_dedup._confirm_partners(units, 75, 5).count()

    assert links(40) == 39 and links(80) == 79


def test_a_stranger_in_a_large_bucket_is_copied_instead_of_the_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 10)
    rows = [(5, 0, i, 0 if i < 1000 else 1000) for i in range(1001)]
    apart = spark.createDataFrame(rows, "bucket long, band int, node long, component long")
    assert near_dedup._units(apart).count() == 1000 + 100 + 1
