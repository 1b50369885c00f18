"""Each stage of the corpus pipeline takes effect and leaves clean documents alone."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import documents, texts, words


def test_stages_remove_what_they_find(spark, tmp_path):
    passage = " ".join(words(2, 45))
    rows = {k: v for k, v in texts().items() if k not in (14, 18)} | {40: " ".join(words(40, 300)), 41: " ".join([*words(50, 30), *words(51, 20)])}
    item = " ".join(words(51, 20))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), str(tmp_path / str(number)))
        kept.append({r.doc_id: r for r in docs.collect()})
        assert number == 4 or docs.columns == columns
    assert set(rows) - set(kept[0]) == {5, 6, 7, 16}
    assert set(kept[0]) - set(kept[1]) == {2, 3, 4}
    assert set(kept[1]) == set(kept[2])
    assert passage in kept[2][11].text and kept[2][12].text == " ".join(words(5, 10)) and kept[2][12].n_chars == len(kept[2][12].text)
    assert kept[2][40].text == rows[40] and kept[2][10].text == rows[10]
    assert set(kept[2]) - set(kept[3]) == {41}
    assert set(kept[4]) == set(kept[3])


def test_one_changed_word_in_fifty_makes_a_near_copy(spark, tmp_path):
    plain = [f"word{k}" for k in range(50)]
    rows = {1: " ".join(plain), 2: " ".join([*plain[:25], "changed", *plain[26:]]), 3: " ".join([*plain[:20], "two", *plain[21:30], "changed", *plain[31:]])}
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, documents(spark, rows), str(tmp_path)).collect()] == [1, 3]


def test_texts_without_labels_are_kept_and_languages_can_be_chosen(spark, tmp_path):
    rows = [(1, "the cat and the dog", "en"), (2, "the man and the sea", "en"), (3, "le chat et le chien", "fr"), (4, "12 !", "en"), (None, "the cat", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda docs, *more: sorted(r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, str(tmp_path), *more).collect())
    assert kept(docs) == kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [1, 2, 3]
    assert kept(docs, ("fr",)) == [3]


def test_repeated_rows_leave_one_copy(spark, tmp_path):
    docs = documents(spark, [(1, " ".join(words(1, 60))), (1, " ".join(words(1, 60))), (2, " ".join(words(1, 60))), (3, "short"), (3, "other text")])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_no_documents(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
