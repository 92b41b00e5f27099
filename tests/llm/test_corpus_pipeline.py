"""The corpus pipeline on a small table folder."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["selected", "Items", "n_words", "n_secrets", "row_number", "set_aside"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.col("doc_id") for n in names})
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        if name != "encoding":
            assert docs.columns == columns
            assert docs.where(" or ".join(f"{n} != doc_id" for n in names)).count() == 0
    assert before / 2 < docs.count() < before
    assert docs.where("n_pieces = 0").count() == 0


def test_all_documents_stay_without_two_grades(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    for name, rated in (("none", []), ("others", [(99, 1), (98, 0)]), ("zeros", [(i, 0) for i in range(9)])):
        labels = spark.createDataFrame(rated, "doc_id long, quality int")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good_documents(spark, docs, f"{tmp_path}/{name}").count() == 9


def test_one_of_near_copies_stays_with_null_and_repeated_ids(spark):
    rows = [(None, "one text"), (5, "one text"), (3, "one text"), (3, "one text"), (None, "another"), (7, "a third")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == ["(3, 'one text')", "(7, 'a third')", "(None, 'another')"]
