import math
import re
from collections import Counter

from coachlens.llm import lexical_search
from tests.llm.texts import ODD, documents, prose


def by_brute_force(texts, items, top=20):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = {i: Counter(terms(text)) for i, text in enumerate(texts) if terms(text)}
    count, total = len(held), sum(c.total() for c in held.values())
    rows = set()
    for item, text in items:
        scores = []
        for i, counts in held.items():
            norm, score = 75 + 25 * counts.total() * count // total, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in c for c in held.values()) + 1)))
                score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * norm))
            scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score}
    return rows


TEXTS = ODD + [prose(i, 20 + i) for i in range(60)] + [prose(2, 50)] * 45 + ["RED1 red1", "Élan élan ÉLAN", "a_b"]
ITEMS = [(0, prose(2, 50)), (1, prose(5, 8)), (2, None), (3, ""), (4, "red1 RED1 unknown"), (5, "élan b"), (6, "x é")]


def ranked(docs, items, **options):
    return [tuple(r) for r in lexical_search.rank_documents(docs, items, **options).collect()]


def test_ranking_matches_every_document_scored(spark, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, TEXTS).repartition(4)
    expected = by_brute_force(TEXTS, ITEMS)
    monkeypatch.setattr(lexical_search, "BLOCK_CLASSES", 7)
    assert sorted(ranked(docs, items)) == sorted(expected)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 3)
    assert sorted(ranked(docs, items)) == sorted(expected)
    assert sorted(ranked(docs, items, top=3)) == sorted(r for r in expected if r[1] <= 3)


def test_empty_tables_and_null_ids(spark):
    items, docs = spark.createDataFrame(ITEMS, "item_id long, text string"), documents(spark, TEXTS)
    assert ranked(docs.limit(0), items) == ranked(docs, items.limit(0)) == []
    unnamed = docs.selectExpr("if(doc_id < 90, null, doc_id) AS doc_id", "text")
    assert {r[2] for r in ranked(unnamed, items)} <= set(range(90, len(TEXTS)))
