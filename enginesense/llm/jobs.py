"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.llm.alignment import align_tokens
from enginesense.llm.lines import remove_common_lines
from enginesense.llm.mixing import mix_sources
from enginesense.llm.near import near_duplicates
from enginesense.llm.pieces import decode_pieces, encode_pieces
from enginesense.llm.quality import COUNTS, fit_quality, judge_quality
from enginesense.llm.scratch import Scratch
from enginesense.llm.sharding import shard_of, shuffled_shards
from enginesense.llm.substrings import remove_repeats
from enginesense.llm.urls import judge_urls
from enginesense.llm.vectors import top_inner_products
from enginesense.llm.warc import read_archives, write_archives
from enginesense.sources import read_table


# Sites and parts of sites whose pages are wanted or not.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed rules and the trees fitted on ``labels``."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    scratch = Scratch(spark, "archives")
    files = write_archives(read_table(spark, folder, "pages"), f"{scratch.base}/warc", scratch)
    number = lambda c: F.regexp_extract(c, "page:(-?[0-9]+)>", 1).try_cast("long")
    return read_archives(files).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform(
            F.col("embedding").cast("array<double>"),
            lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double")))
        .alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0"), 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines they share with earlier ones."""
    return remove_common_lines(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents under merge-dropout, and whether they decode to the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, piece_model_path()), piece_model_path())
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shuffled shards, and the shard each would have of 17."""
    return shuffled_shards(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    plan = mix_sources(read_table(spark, folder, "documents"))
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0))
    return plan.groupBy("doc_id", "size", "source_size", "target").agg(taken.alias("taken"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that repeat."""
    return remove_repeats(read_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def accepted_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is accepted: by a rule, or by how it is spelled."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE's tokens of each document line up with a SentencePiece model's."""
    byte_model_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    linked = align_tokens(read_table(spark, folder, "documents"), byte_model_path, piece_model_path(),
                          shorten=lambda groups: hashlib.sha256(groups).hexdigest())
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))
