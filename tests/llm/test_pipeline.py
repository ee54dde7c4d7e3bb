"""The stages of the corpus pipeline on tables with odd rows and columns of clashing names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from dimhistory.sources.tables import read_table


def test_stages_keep_all_columns(spark, data_dir):
    docs = read_table(spark, data_dir("odd"), "documents").withColumns({name: F.lit("own") for name in ("_original", "_language", "language", "row", "secrets")})
    for stage in (corpus_pipeline.keep_readable, corpus_pipeline.redact_secrets):
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()
        assert kept.select("_original", "_language", "language", "row", "secrets").distinct().collect() == [("own",) * 5]


def test_secrets_leave_the_text_and_its_length(spark):
    # The secret is made up for this test.
    rows = [(1, 'client_secret = "q8Zr7Lk2Pw9X"', 30), (2, "plain words", 11), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn("_original", F.lit("kept"))
    found = {r.doc_id: tuple(r)[1:] for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert found[2] == ("plain words", 11, "kept") and found[3] == (None, 0, "kept")
    text, length, _ = found[1]
    assert "q8Zr7Lk2Pw9X" not in text and length == len(text)
