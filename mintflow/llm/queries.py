"""Entry points: each function takes a session and the folder of the corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.llm.bpe import decode_tokens, encode_texts
from mintflow.llm.divergence import source_divergence
from mintflow.llm.filters import audit_document_filters
from mintflow.llm.licences import scan_licences
from mintflow.llm.mixing import mix_sources
from mintflow.llm.neighbours import nearest_neighbours
from mintflow.llm.pages import extract_main_text
from mintflow.llm.quality import score_quality
from mintflow.llm.sharding import shard_by_bytes
from mintflow.llm.simhash import simhash_groups
from mintflow.llm.substrings import remove_repeated_passages
from mintflow.llm.toxicity import score_toxicity
from mintflow.llm.vectors import embedding_groups
from mintflow.llm.words import WORD

TOKENIZER = "byte_bpe_50k.json"
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that ``TOKENIZER_DIR`` provides."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the documents, by a hash of the id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_count(text_column: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and the one row of each that stays."""
    return embedding_groups(_read(spark, root, "embeddings"), 0.9)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 2 differing bits."""
    groups = simhash_groups(_read(spark, root, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each web page states or inherits from the nearest licence file above it."""
    address = F.regexp_replace(F.regexp_replace("url", r"[?#].*$", ""), r"^[a-zA-Z]+://", "")
    pages = _read(spark, root, "pages").select("page_id", address.alias("path"), "html")
    return scan_licences(pages, "page_id", "path", "html")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings of largest inner product with every twentieth one."""
    vectors = _read(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of 20 words that occur earlier, and a digest of the rest."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the documents."""
    labels = _read(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    scores = score_toxicity(_read(spark, root, "documents"), labels)
    score = F.col("toxicity_score")
    return scores.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= LEAST_TOXICITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document, so that sources meet their target weights."""
    docs = _read(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(docs, "size", weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of four fifths of the documents."""
    labels = _read(spark, root, "labels").where(~held_out()).select("doc_id", "quality")
    scores = score_quality(_read(spark, root, "documents"), labels)
    score = F.col("quality_score")
    return scores.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with their place in the shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shard_by_bytes(_read(spark, root, "documents").select("doc_id", "text"), shards=24).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids and decoded again: the number of tokens and digests of ids and text."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_file()).drop("text")
    return decode_tokens(encoded, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_read(spark, root, "pages"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(_read(spark, root, "documents"), least_docs=10, top_terms=10)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove, alone and after each other, in every order and for each source."""
    return audit_document_filters(_read(spark, root, "documents"), _read(spark, root, "labels"))
