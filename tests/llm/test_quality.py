"""Quality scores, in a session that has written tables before."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskmetrics.llm import language, quality
from deskmetrics.sources.sinks import write_table


def test_scores_after_a_table_was_written(spark, sf001, scratch):
    write_table(spark.range(3), f"{scratch}/numbers", "fail")
    found = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = found.where("held_out").join(labels, "doc_id").where("quality is not null")
    right = held_out.select(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count() and right > 0.9


def test_numbers_that_look_like_letters_have_no_language():
    compressors = language.Compressors({"en": b"the quick brown fox", "de": b"der schnelle fuchs"})
    assert [compressors.classify(t)[0] for t in ("½", "Ⅷ", "① ②", "10²")] == ["und"] * 4
