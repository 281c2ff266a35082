"""Mixing sources to target weights, by index, with DataFrame functions only.

Each source's documents form one stream of words in a seeded order, cut into
blocks of a fixed number of words. A source gets as many slots in the mix as
its target needs blocks. Every slot draws its output shard, so a source's
counts over the shards are a multinomial draw, and finds its block through a
pseudorandom permutation of the source's block numbers; a second pass over a
source uses another permutation. Blocks and slots then meet in a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginesense.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space before it, and at the end of the text after it.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"

# Each source's stream is laid out in this many parts side by side.
PARTS = 4096
# Slots generated from one row.
RUN = 8_192
# Rounds of the index permutation.
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: list[int], percent: int, most: int) -> DataFrame:
    """Words that each source should give.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``percent`` % of all words by them. None gives more than ``most`` times
    its own words; what it can't take is shared by the others the same way.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    # Sources ordered by how soon they fill up: one is full if an even share of
    # what the fuller ones leave is more than it can take.
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", (F.row_number().over(named) - 1).cast("long"))
            .withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(Window.partitionBy()) * percent / 100
                        - F.sum("cap").over(by_room) + F.col("cap"))
            .withColumn("share", F.col("left") / F.sum("weight").over(
                by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.col("share") >= F.col("room"))
            .withColumn("share", F.max(F.when(~F.col("full"), F.col("share"))).over(Window.partitionBy()))
            .select("source", "source_no", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("share") * F.col("weight"))
                    .cast("double").alias("target")))


def permuted(index: Column, count: Column, *key: Column) -> Column:
    """Image of ``index`` under a permutation of 0 to ``count`` - 1 chosen by ``key``.

    Each round pairs every number with a partner and swaps the pairs that a
    hash picks, which is a permutation for any count.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, r) % count - x, count)
        return F.when(F.xxhash64(*key, r, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", *, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150,
                most: int = 2, block_words: int = 128, shards: int = 16, seed: int = 7) -> DataFrame:
    """Plan a mix: which words of which document go where.

    Returns a row per use of a piece of a document: the id, ``source``,
    ``size`` (the document's words), ``source_size``, ``target``, the piece as
    ``first_word`` and ``n_words``, and its ``shard`` and ``slot``. Pieces that
    the mix leaves out, and documents without words, have a NULL slot. Reruns
    give the same mix.

    A NULL source is a source of its own; a NULL text has no words. Repeated
    rows are mixed each by itself. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    per_block = F.col("source_size") / F.col("n_blocks")
    sources = scratch.save(
        source_targets(sized, list(weights), percent, most)
        .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("n_slots", F.when(F.col("n_blocks") > 0, F.round(F.col("target") / per_block))
                    .otherwise(0).cast("long")))

    part = (sized.withColumn("order", F.xxhash64(F.lit(seed), "id"))
            .withColumn("part", F.pmod("order", F.lit(PARTS))))
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (part.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("part_start", F.coalesce(
                 F.sum("part_size").over(before("part").partitionBy("source")), F.lit(0)))
             .drop("part_size"))
    inside = F.coalesce(F.sum("size").over(before("order", "id", "size").partitionBy("source", "part")), F.lit(0))
    same = lambda a, b, *more: [a["source"].eqNullSafe(b["source"]), *(a[c] == b[c] for c in more)]
    part = part.withColumn("inside", inside)
    placed = part.join(parts, same(part, parts, "part")).select(
        part["id"], part["source"], "size", (F.col("part_start") + F.col("inside")).alias("start"))
    placed = placed.join(sources, same(placed, sources)).select(
        "id", placed["source"], "source_no", "size", "source_size", "target", "start")

    first, last = F.col("start"), F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))
    pieces = (placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
              .withColumn("from", F.greatest(first, F.col("block") * block_words))
              .withColumn("n_words", F.least(last, (F.col("block") + 1) * block_words) - F.col("from"))
              .withColumn("first_word", F.col("from") - first).drop("from", "start"))

    slots = (sources.where("n_slots > 0")
             .withColumn("run", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(RUN))))
             .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
             .withColumn("slot", F.explode(F.sequence(
                 "run", F.least(F.col("run") + (RUN - 1), F.col("n_slots") - 1))))
             .withColumn("pass", F.floor(F.col("slot") / F.col("n_blocks")))
             .select("source_no", "slot",
                     permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"),
                              F.lit(seed), F.col("source_no"), F.col("pass")).alias("block"),
                     F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), F.lit(shards)).alias("shard")))
    # The slots grow with the corpus, though they come from a small table.
    return (pieces.join(slots.hint("merge"), ["source_no", "block"], "left")
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    "first_word", "n_words", "shard", "slot"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """Carry out a mix: the pieces' texts, with all columns of their documents.

    Takes the options of ``mix_sources`` and adds ``shard`` and ``slot``
    (replacing input columns of these names). Pieces of one document in turn
    give its text back character by character. Ids must be unique; rows
    without an id or without words can't be placed and are left out.
    """
    plan = mix_sources(docs, id_col, text_col, source_col, **options).where("slot is not null")
    pieces = plan.groupBy(F.col(id_col).alias("_id")).agg(
        F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("_pieces"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(SPACED_WORD), F.lit(0))
    cut = F.transform("_pieces", lambda p: F.struct(
        p["shard"].alias("shard"), p["slot"].alias("slot"), F.array_join(F.slice(
            "_words", (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))
    return (docs.join(pieces, docs[id_col] == F.col("_id")).withColumn("_words", words)
            .withColumn("_piece", F.explode(cut))
            .withColumns({text_col: F.col("_piece.text"), "shard": F.col("_piece.shard"),
                          "slot": F.col("_piece.slot")})
            .drop("_id", "_pieces", "_words", "_piece"))
