"""The corpus pipeline and the corpus queries over a small table with odd rows."""

import hashlib
import os

import corpus_pipeline
import pytest
from mintflow.llm import queries
from pyspark.sql import functions as F

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_hand_on_documents_and_take_effect(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet").cache()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, ODD).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, ODD)
    assert tokens.count() == counts[-1]


def test_filters_judge_rows_of_null_and_repeated_ids(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    kept = corpus_pipeline.good_quality(spark, docs, ODD).select("doc_id").distinct()
    good, bad = docs.join(kept, "doc_id", "left_semi"), docs.join(kept, "doc_id", "left_anti")
    unnamed = bad.orderBy("doc_id").limit(5).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    assert unnamed.count() == 5
    assert corpus_pipeline.good_quality(spark, docs.unionByName(unnamed), ODD).where("doc_id is null").count() == 0

    # made-up texts: three copies with two ids, three without any id, and another text under a used id
    text, other, third = ("".join(f"{w}{i} " for i in range(60)) for w in ("red", "blue", "green"))
    rows = [(4, text), (3, text), (3, text), (None, text), (None, other), (None, other), (3, third)]
    found = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), ODD).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, text), (None, other), (3, third)], key=str)


def test_quality_filter_moves_no_documents(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet")
    plan = corpus_pipeline.good_quality(spark, docs, ODD)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan


def test_mixed_sources_meet_their_targets(spark):
    # made-up texts: source a wants more words than it has, b and c fewer
    rows = [(i, "five words in each text", "en", s, 23) for i, s in enumerate("a" * 100 + "b" * 300 + "c" * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mixed_sources(spark, docs, ODD).groupBy("source").count().collect()
    # weights 5, 2, 1 share 800 texts; a stops at three times its size, b and c share the other 500
    assert dict(mixed) == {"a": 300, "b": pytest.approx(1000 / 3, abs=1), "c": pytest.approx(500 / 3, abs=1)}


def test_tokens_come_with_a_digest_of_their_text(spark):
    docs = spark.createDataFrame([(1, "Grüße, twice  spaced 🙂", "a"), (2, "", "a")], "doc_id long, text string, source string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokenized(spark, docs, ODD).collect()}
    assert found == {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}


def test_stages_take_empty_and_null_documents(spark):
    rows = [(1, None, None, None, None), (None, "no id", "en", "a", 5), (2, "", "en", "a", 0), (2, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, ODD).collect()
        assert stage(spark, docs.limit(0), ODD).count() == 0


def test_stages_leave_other_columns_as_they_are(spark):
    names = ["target", "repeats", "source_size", "n_words", "n_removed", "kept_text", "_key", "_row", "_words", "_copy", "_block", "document", "row", "key", "words"]
    docs = spark.read.parquet(f"{ODD}/documents.parquet").limit(60)
    docs = docs.select("*", *(F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, ODD)
        assert found.columns == docs.columns, name
        assert found.count() and all(r[c] == f"{c} of {r.doc_id}" for r in found.collect() for c in names), name


@pytest.mark.parametrize("query, table", [
    (queries.embedding_near_duplicates, "embeddings"), (queries.simhash_near_duplicates, "documents"), (queries.page_licences, "pages"),
    (queries.repeated_passages, "documents"), (queries.toxicity_scores, "documents"), (queries.source_mix, "documents"),
    (queries.quality_scores, "documents"), (queries.document_shards, "documents"), (queries.token_round_trip, "documents"),
])
def test_queries_answer_for_every_row(spark, query, table):
    assert query(spark, ODD).count() == spark.read.parquet(f"{ODD}/{table}.parquet").count()
