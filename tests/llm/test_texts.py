import base64
import os
import random
import re
import tracemalloc
import zipfile

import numpy as np
import tiktoken

from coachlens.llm import bpe, fingerprints, html_text, language, mixing, secret_scan, warc_zip
from tests.llm.texts import ODD, documents, prose


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def ranks():
    with open(rank_file(), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def test_encoding_matches_the_public_library(spark):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks(), special_tokens={})
    texts = ODD + ["it's 2024 … naïve 東京 \t\n  end ", "aaaa" * 500, "=" * 200, "don't\n\n\n stop"]
    rows = bpe.encode_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_prefix_table_takes_appends_and_edits():
    encoder = bpe.PrefixEncoder(ranks())
    table = encoder.last_tokens(b"unbeliev")
    assert encoder.last_tokens(b"unbelievable", table) == encoder.last_tokens(b"unbelievable")
    assert encoder.last_tokens(b"unbelted", table[:5]) == encoder.last_tokens(b"unbelted")


def test_chunks_split_like_the_whole_text():
    text = prose(1, 300).replace("2", "  \n ")
    pieces = [p for chunk in bpe.chunks(text, 40) for p in bpe.regex.findall(bpe.SPLIT, chunk)]
    assert pieces == bpe.regex.findall(bpe.SPLIT, text)


def test_spelled_out_split_gives_the_same_pieces():
    every = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    for text in ("a".join(every), "  ".join(every), " ".join(every), "".join(every), "it's 1'll\x1c \x85\n x"):
        assert bpe.basic_plane_split().findall(text) == bpe.regex.findall(bpe.SPLIT, text)


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and that with this from have", "de": "der und nicht auch eine sich über schon"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=30)), lang)
            for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 !", "de"), (92, "x", None)],
                                 "doc_id long, text string, lang string")
    profiles = language.language_profiles(docs.where(~language.held_out()))
    found = {r.doc_id: r for r in language.identify_language(docs, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (90, 91)] == ["und", "und"] and found[92].lang_pred in words
    assert language.identify_language(docs, profiles.limit(0)).where("lang_pred <> 'und'").count() == 0


def test_secret_spans_match_the_plain_expressions(spark):
    """Credentials here are made up for the test."""
    parts = ["token", "Secret", "=", ":", " ", '"', "abcdef", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "api_key", "\n"]
    texts = [None, ""] + ["".join(random.Random(i).choices(parts, k=12)) for i in range(800)]
    rules = [("assign", secret_scan.ASSIGNED + "([A-Za-z0-9+/_.=-]+)", re.I | re.A, lambda m: len(m[2]) >= 6),
             ("access", "AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)]

    def plain(text):
        found = [(m.start(), i, m.end()) for i, (_, pattern, flags, keep) in enumerate(rules)
                 for m in re.finditer(pattern, text or "", flags) if keep(m)]
        return [(rules[i][0], start, end) for start, i, end in sorted(found)]

    rows = secret_scan.scan_secrets(documents(spark, texts), secret_scan.BASE_RULES).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def test_secrets_in_a_long_dump_take_little_memory():
    """A megabyte of made-up hex digits, in one run and then in lines."""
    digits = "".join(random.Random(1).choices("0123456789abcdef", k=1_000_000))
    lines = "\n".join(digits[i:i + 64] for i in range(0, len(digits), 64))
    scanner = secret_scan.Scanner(secret_scan.BASE_RULES + secret_scan.MORE_RULES)
    for text, count in ((digits, 1), (lines, 15_625)):
        tracemalloc.start()
        assert len(scanner.scan(text)) == count
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20_000_000


def test_main_text_of_pages(spark):
    long = prose(1, 60)
    pages = [
        (0, f"<nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>a<b>b</b>  c<br>d<p>{long}</article><footer>(c)</footer>",
         f"Title & more\nab c d\n{long}"),
        (1, f"<div class=menu>{long}</div><div class=post><h2>A short heading</h2><p>{long}</div><section id=comments><p>{long}</section>",
         f"A short heading\n{long}"),
        (2, None, ""), (3, "", ""), (4, "<script>var x = '<p>'", ""), (5, "<article>1 < 2 > 0", "1 < 2 > 0")]
    rows = html_text.extract_text(spark.createDataFrame([p[:2] for p in pages], "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: text for i, _, text in pages}


def test_main_text_of_articles_that_mention_comments_and_of_short_blocks():
    tree = html_text.grow_tree()
    for page, text in [
            ("<article class='post has-comments'><p>One.</article>", "One."),
            ("<main class='no-comments'><p>One.</main>", "One."),
            ("<main><article class='post comments'><p>One.</article></main>", "One."),
            ("<div class='post with-comments'><p>One.</div>", "One."),
            ("<article><p>One.<section id='discussion'><p>Two.</section></article>", "One.\nTwo."),
            ("<article><p>One.<article class=comment><p>Mine.</article></article><div id=discussion><p>Mine.</div>", "One."),
            ("<div class=content><p>Yes.<p>No?<ul><li>a<li>b c</ul><p>Well.</div>", "Yes.\nNo?\na\nb c\nWell."),
            ("<div><a href=x>Home</a></div><div class=content><p>Yes.<p>No?</div><div class=footer>(c)</div>", "Yes.\nNo?")]:
        assert html_text.main_text(page, tree) == text


def test_fingerprints_recover_differences():
    first, second = fingerprints.digests(prose(1, 900)), fingerprints.digests(prose(1, 700) + prose(2, 300))
    (only_first, only_second), same = fingerprints.differing([first, first], [second, first])
    assert set(only_first.tolist()) == set(first.tolist()) - set(second.tolist())
    assert set(only_second.tolist()) == set(second.tolist()) - set(first.tolist())
    assert not len(same[0]) and not len(same[1])


def test_texts_of_many_short_repeats_can_be_compared():
    first = "\n".join(a + b for a in "abcdefgh" for b in "abcdefgh" for _ in range(60))
    second = first.replace("a", "z")
    keys = fingerprints.digests(first)
    assert len(keys) == 64 * 60
    assert fingerprints.likeness([keys], [fingerprints.digests(second)]) == [49 / 79]


def test_compare_versions_of_odd_texts(spark):
    docs = documents(spark, ODD).selectExpr("doc_id", "text", "text AS other")
    rows = fingerprints.compare_versions(docs, "text", ["other"], keep=["doc_id"]).collect()
    assert len(rows) == len(ODD) and all(r.near_other == 1.0 and r.fingerprint == r.other_fingerprint for r in rows)


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 50, "b": 4000, "c": 3000, None: 2000}
    rows = [(i, prose(i, 10), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    docs = spark.createDataFrame(rows + [(9999, None, "b")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).join(docs, "doc_id").selectExpr("source", "target", "size * repeats AS taken", "repeats")
    found = {r.source: r for r in mixed.groupBy("source").agg({"target": "max", "taken": "sum", "repeats": "max"}).toDF(
        "source", "repeats", "target", "taken").collect()}
    left = 9050 - 150
    expected = {"a": 150, "b": left * 2 / 6, "c": left * 3 / 6, None: left / 6}
    for source, target in expected.items():
        row = found[source]
        values = sorted([row.target, row.taken, row.repeats])
        assert values[0] <= 3 and np.isclose(values[2], target, atol=11) and np.isclose(values[1], target, atol=11)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "u1", "<p>é"), (2, None, "<p>é"), (3, "u3", None), (4, "u4", ""), (5, "u5", "x" * 99999)],
                                  "page_id long, url string, html string")
    archives = warc_zip.write_archives(pages.repartition(2))
    rows = {r.record_id[10:-1]: r for r in warc_zip.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        "1": ("response", None, 5), "2": ("revisit", "<urn:page:1>", 5), "3": ("response", None, 0),
        "4": ("revisit", "<urn:page:3>", 0), "5": ("response", None, 99999)}
    assert bytes(rows["1"].payload).decode() == "<p>é" and rows["1"].payload_digest == rows["2"].payload_digest
    none_small = warc_zip.write_archives(pages, least_revisit_bytes=6)
    assert warc_zip.read_archives(none_small, payloads=False).where("record_type = 'revisit'").count() == 0


def test_zip_directory_with_more_members_than_plain_zip_counts(scratch_dir):
    path = os.path.join(scratch_dir, "many.zip")
    with zipfile.ZipFile(path, "w") as packed:
        for i in range(65_600):
            packed.writestr(f"f{i}", b"%d" % i)
    with open(path, "rb") as file:
        found = warc_zip.members(file)
        assert len(found) == 65_600
        file.seek(found[-1].start)
        assert file.read(found[-1].size) == b"65599"


def test_page_text_with_awkward_markup():
    tree = html_text.grow_tree()
    pages = {
        "<script>var a='<!--';</script><article><p>One.</article>": "One.",
        "<article><p data-x=\"<b>hi</b>\">Two <b title='a > b'>words</b>.</p></article>": "Two words.",
        "<article><style>p { } <p>no</p></style><p>Three.</p><script>unclosed": "Three.",
        "<article><section class='share-price'><p>Four.</p></section><div class='search-results'>Five.</div>"
        "<div id=social-history>Six.</div><div class='share-buttons'>Send</div><div class='big ads'>Buy</div></article>":
            "Four.\nFive.\nSix.",
    }
    for page, text in pages.items():
        assert html_text.main_text(page, tree) == text
