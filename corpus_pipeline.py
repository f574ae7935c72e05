"""Builds a training corpus from raw documents: filter, deduplicate, clean, mix, tokenize.

Each stage takes the documents that the one before it kept, as a stored table.  Documents go
through the quality classifier with their scores, so they are never shuffled to meet them.
Copies are stored by key first: while they are few, whole documents needn't move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.llm.bpe import decode_tokens, encode_texts
from mintflow.llm.mixing import mix_sources
from mintflow.llm.quality import score_quality
from mintflow.llm.queries import LEAST_QUALITY, held_out, tokenizer_file, word_count
from mintflow.llm.simhash import simhash_groups
from mintflow.llm.substrings import remove_repeated_passages
from mintflow.llm.tables import stored


def packed(docs: DataFrame, *columns: Column | str, without: str = "") -> DataFrame:
    """Documents as one column ``document``, beside what a stage works on, so that no name can clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != without)).alias("document"), *columns)


def unpacked(rows: DataFrame, docs: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of ``docs`` from packed ``rows``, those in ``new`` with new values."""
    return rows.select(*((new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects, each row by its own text: ids may be null or repeated."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    # rows of equal id and text have equal scores, so they may share a key
    own = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    key = F.md5(own.cast("binary")).alias("key")
    known = docs.select("doc_id", key).join(labels, "doc_id").select("key", "quality")
    scored = score_quality(packed(docs, key, "text", without="text"), known, "key", kept=("document", "text"))
    return unpacked(scored.where(F.col("quality_score") >= LEAST_QUALITY), docs, {"text": F.col("text")})


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id in each group of near duplicates.

    Null ids come last.  Of rows that repeat the smallest id, one stays.
    """
    rows = stored(packed(docs, "doc_id").withColumn("row", F.monotonically_increasing_id()))
    groups = simhash_groups(rows.select("row", "document.text"), shingle=3, max_bits=2, id_column="row")
    order = F.struct(F.isnull("doc_id"), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    copies = stored(rows.select("row").join(kept, "row", "left_anti"))
    return rows.join(copies, "row", "left_anti").select("document.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 20 words or more that occur earlier out of the texts; other texts stay as they are."""
    cleaned = remove_repeated_passages(packed(docs, "doc_id", "text", without="text"), window=20)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return unpacked(cleaned, docs, new)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source's words meet its target weight."""
    mix = mix_sources(packed(docs, "doc_id", "source", word_count().alias("words")), "words", weights=(5, 2, 1), max_repeats=3)
    copies = F.array_repeat(F.lit(1), F.col("repeats").cast("int"))  # none of a document that the mix leaves out
    return mix.withColumn("copy", F.explode(copies)).select("document.*")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, as little-endian unsigned 32-bit integers, and a digest of what they decode to."""
    encoded = stored(encode_texts(docs, tokenizer_file()).select("doc_id", "source", "n_tokens", "tokens"))
    digest = F.sha2(F.col("decoded").cast("binary"), 256)
    return decode_tokens(encoded, tokenizer_file()).withColumn("decoded_sha256", digest).drop("decoded")


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return stored(STAGES[-1][1](spark, docs, sf_dir))
