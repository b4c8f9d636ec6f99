import corpus_pipeline
from tests.llm.texts import documents, prose

#: Columns named like those that the operators use inside.
CLASHING = "doc_id", "text", "lang", "source", "kept_id", "taken_copy", "taken_id", "repeats", "lang_pred", "kept"


def clashing(spark, texts, lang="en"):
    rows = [(i, text, lang, "ab"[i % 2], *[7] * 6) for i, text in enumerate(texts)]
    kinds = ["long", "string", "string", "string", *["int"] * 6]
    return spark.createDataFrame(rows, ", ".join(map(" ".join, zip(CLASHING, kinds))))


def ids(docs):
    assert tuple(docs.columns) == CLASHING
    rows = docs.collect()
    assert all(tuple(r)[4:] == (7,) * 6 for r in rows)
    return sorted(r.doc_id for r in rows)


def test_texts_with_letters_stay_when_no_language_is_known(spark):
    texts = [None, "", "-- 12 --", "x", "é 1", "東京", "one two"]
    for lang in (None, "en"):
        kept = corpus_pipeline.known_language(spark, documents(spark, texts, lang=lang), "")
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_missing_languages_are_filled_in(spark):
    english, german = "the of and that with this from have", "der und nicht auch eine sich über schon"
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [(english, "en"), (german, "de"), (german + " sich", None), (english + " the", None), ("12", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {0: "en", 1: "de", 2: "de", 3: "en"}


def test_one_of_each_group_of_copies_stays(spark):
    text = prose(1, 80)
    docs = clashing(spark, [text, "other words", text, text + " end", None, ""])
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [0, 1, 2, 3]
    assert ids(corpus_pipeline.without_exact_copies(spark, docs, "")) == [1, 2, 3, 5]
    assert ids(corpus_pipeline.without_near_copies(spark, docs, "")) == [0, 1, 4, 5]


def test_the_mix_repeats_small_sources(spark):
    docs = clashing(spark, [prose(i, 50) for i in range(40)])  # source b has twice the weight of source a
    taken = ids(corpus_pipeline.mixed_sources(spark, docs, ""))
    assert abs(sum(i % 2 for i in taken) - 2 * sum(1 - i % 2 for i in taken)) <= 3
    assert abs(len(taken) - 40) <= 2 and max(map(taken.count, taken)) <= 3


def test_all_stages(spark, scratch_dir):
    text = prose(1, 80)
    texts = [text, text, text + " end", None, "", "12", *[prose(i, 30) for i in range(2, 30)]]
    docs = clashing(spark, texts)
    docs.write.parquet(f"{scratch_dir}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, f"{scratch_dir}/some").collect()]
    assert set(found) <= {1, *range(6, len(texts))} and len(set(found)) > 15
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
