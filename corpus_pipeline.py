"""From raw documents to token pieces in five stages.

Each stage reads what the one before it wrote and decides on all of it:
quality rules, removal of shared lines, one document per group of near
duplicates, mixing of sources to their weights, and encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.llm.jobs import piece_model_path
from enginesense.llm.lines import remove_common_lines
from enginesense.llm.mixing import mixed_texts
from enginesense.llm.near import near_duplicates
from enginesense.llm.pieces import encode_pieces
from enginesense.llm.quality import fit_quality, judge_quality
from enginesense.llm.scratch import Scratch
from enginesense.sources import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.hint("merge").join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the quality trees."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _only(docs, judge_quality(docs, model).where("kept"))


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of earlier ones; those with nothing left go."""
    left = remove_common_lines(docs).where(r"n_removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("kept"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, as many from each source as its weight asks for."""
    mixed = mixed_texts(docs, block_words=1024)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS, "slot")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token pieces under merge-dropout, drawn anew where the mix repeats a text."""
    return encode_pieces(docs, piece_model_path(), use_cols=("slot",)).select("doc_id", "source", "n_chars", "pieces")


STAGES = [
    ("quality", good_documents),
    ("line_dedup", own_lines),
    ("near_dedup", one_per_group),
    ("mixing", weighted_mix),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each one's result."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
