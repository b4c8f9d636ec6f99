import os
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from coachlens.llm import packing
from tests.llm.texts import ODD, documents, prose


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(text):
    return library().encode(text, add_special_tokens=False).ids


def check(rows, texts, capacity):
    """Every id lies in one piece, sequences have no gaps, and little of them is padding."""
    documents_of, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids
        documents_of[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, len(ids)))
    for i, text in enumerate(texts):
        held, whole = [], library_ids(text or "") + [2]
        for start, ids, tokens in sorted(documents_of[i]):
            assert start == len(held) and tokens == len(whole)
            held += ids
        assert held == whole
    padding = 0
    for pieces in sequences.values():
        used = 0
        for offset, length in sorted(pieces):
            assert offset == used
            used += length
        assert used <= capacity
        padding += 0 if used & (used - 1) == 0 else capacity - used
    assert padding <= 0.01 * sum(len(np.frombuffer(r.ids, "<u4")) for r in rows)


def test_packed_sequences_hold_every_id_once(spark):
    texts = ODD + [prose(i, 5 + 37 * i) for i in range(40)] + [prose(3, 900)] * 20
    docs = documents(spark, texts).repartition(5)
    check(packing.pack_documents(docs, tokenizer_file()).collect(), texts, 4096)
    check(packing.pack_documents(docs, tokenizer_file(), capacity=256).collect(), texts, 256)


def test_open_sequences_are_packed_by_fewer_and_fewer_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_SEQUENCES", 12)
    texts = [prose(i, 40) for i in range(200)]
    docs = documents(spark, texts).repartition(20)
    rows = packing.pack_documents(docs, tokenizer_file(), capacity=128, classes=4).collect()
    check(rows, texts, 128)
    assert len({r.sequence_id >> 56 for r in rows}) > 2


def test_empty_tables_and_repeated_ids(spark):
    docs = documents(spark, ["one two", "three"])
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0
    twice = docs.union(docs).selectExpr("if(doc_id = 1, null, doc_id) AS doc_id", "text", "1 AS start", "2 AS ids")
    rows = packing.pack_documents(twice, tokenizer_file()).collect()
    assert sum(len(r.ids) // 4 for r in rows) == 2 * (len(library_ids("one two")) + len(library_ids("three")) + 2)


def test_cuts_fill_sequences():
    for tokens in (1, 255, 256, 257, 2100, 3000, 4095, 4096, 9000):
        cut = packing.cut_lengths(tokens)
        assert sum(length for length, _ in cut) == tokens
        assert all(length == 4096 // k if k < 16 else length < 4096 / 15 for length, k in cut)


def test_words_are_encoded_as_the_library_does():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    for text in ("It's 'S a's.b c.'s <|endoftext|> x\x1cy", "É! ñ.. ß ÿ À × ÷ œ İx 12a3 a1.", " \n\t ", "Σας ΣΑΣ?!.",
                 "日本語 text。and", "é.a áb c.́", "don't.DON'T!", "x" * 3000, "a b c\x85d"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(text), text
