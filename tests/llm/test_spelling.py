import random
from collections import Counter

from coachlens.llm import spelling
from tests.llm.texts import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(counts):
    form, near = {}, {w: [o for o in counts if one_edit(w, o)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return rows


def test_variants_match_all_pairs(spark, monkeypatch):
    """Few letters give many neighbours, ties and chains; small blocks put a group into several units."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 60)
    monkeypatch.setattr(spelling, "BATCH_WORDS", 20)
    pick = random.Random(4)
    counts = {"".join(pick.choices("abé", k=pick.choice((1, 2, 5, 6, 7)))): pick.choice((1, 3, 3, 6, 20, 50))
              for _ in range(400)} | {"x" * 700: 9, "x" * 350 + "y" + "x" * 350: 4, "wōrd": 2, "wōrds": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == by_brute_force(counts)


def test_a_long_chain_leads_to_its_root(spark):
    chain = ["a" * i for i in range(5, 25)]
    words = spark.createDataFrame([(w, 3 * 2 ** i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.spelling_variants(words).collect()} == {chain[-1]}


def test_words_of_all_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = [None, "", "Garden GARDEN garden1garden", "ÉTÉÉÉ étééé ÉTÉÉÉ ÉTÉÉÉ", "tiny tiny tiny", "seldom seldom", "garden's"]
    counted = spelling.count_words(documents(spark, texts)).collect()
    assert Counter({r.word: r.n for r in counted}) == {"garden": 5, "ÉtÉÉÉ": 3}


def test_no_words(spark):
    counted = spelling.count_words(documents(spark, []).limit(0))
    assert spelling.spelling_variants(counted).count() == 0
