"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into runs of bytes. Where both end a token at the
same byte, they agree; the tokens between two such places are a group, and all
tokens of one side in a group are linked with all of the other side. To find
the places, an as-of merge gives each token's start the other side's token that
covers it. Merged in both directions, this yields all pairs that overlap, and
pairs with equal ends close a group.

How often two token ids are linked is a table, counted by document. The
documents meet it in blocks: a block lists its linked id pairs once, the counts
are joined to these lists, and each document's sums are taken from its block.
So what is shuffled are pairs per block, not the links of each document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm import words as W
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]
Shorten = Callable[[bytes], str]

# Texts are tokenized in slices of about this many bytes.
SLICE_BYTES = 1 << 18
# A block of documents has about this many different links.
BLOCK_LINKS = 1 << 20
# Parquet holds a row group in memory to write it, and so does Spark to read it.
ONE_BY_ONE = {"parquet.block.row.count.limit": "1"}
# How byte-level vocabularies cut a text before they merge bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable
    ones for themselves, the others from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE from a ``tokenizers`` file; encodes a text behind a space.

    Strings of special tokens inside a text are plain text. Every byte has a
    token, so a text always comes back whole.
    """

    lossless = True

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stated = json.load(f)
        special = {t["content"] for t in stated["added_tokens"]}
        vocabulary, byte = stated["model"]["vocab"], _byte_of_character()
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in stated["model"]["merges"]]
        if made != sorted(made) or stated["pre_tokenizer"]["type"] != "ByteLevel" or stated["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE with ids in the order of its merges")
        ids = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=CUTS, mergeable_ranks=ids, special_tokens={})
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {t}") for t in texts]


class PieceTokens:
    """A SentencePiece model, which puts a space in front of a text itself."""

    lossless = False

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _side(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """Tokens with their document and their place in the joined texts."""
    doc = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    token = np.fromiter(chain.from_iterable(ids), np.int64, len(doc))
    end = np.cumsum(sizes[token])
    return pd.DataFrame({"doc": doc, "token": token, "start": end - sizes[token], "end": end, "at": np.arange(len(doc))})


def closing_tokens(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each side's tokens, whether they close a group.

    Both sides have ``doc``, ``start`` and ``end``, in order of ``start``, and
    cover the same places.
    """
    names = {"end": "other_end", "at": "other"}
    covering = [pd.merge_asof(a[["doc", "start", "end", "at"]], b[["doc", "start", "end", "at"]].rename(columns=names),
                              on="start", by="doc") for a, b in ((first, second), (second, first))]
    overlaps = [covering[0][["at", "other", "end", "other_end"]].to_numpy(),
                covering[1][["other", "at", "other_end", "end"]].to_numpy()]
    closing = np.zeros(len(first), bool), np.zeros(len(second), bool)
    for pairs in overlaps:
        equal = pairs[pairs[:, 2] == pairs[:, 3]]
        closing[0][equal[:, 0]] = closing[1][equal[:, 1]] = True
    return closing


def _links(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray],
           doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair and number of the links of all groups; ``doc`` has each group's document.

    A pair is one number, the first id times 2^32 plus the second. In groups
    with several tokens, equal ids of a side are counted first, so that a long
    group gives few rows.
    """
    n_a, n_b = (np.bincount(g, minlength=len(doc)) for g in groups)
    single = (n_a == 1) & (n_b == 1)
    found = [(doc[single], ids[0][single[groups[0]]] << 32 | ids[1][single[groups[1]]], np.ones(single.sum(), np.int64))]
    sides = []
    for token, group in zip(ids, groups):
        inside = ~single[group]
        keys, counts = np.unique(group[inside] << 32 | token[inside], return_counts=True)
        sides.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    (group_a, ids_a, counts_a), (group_b, ids_b, counts_b) = sides
    # Each id of the first side meets all of the second one's in its group.
    kinds = np.bincount(group_b, minlength=len(doc))
    times = kinds[group_a]
    a = np.repeat(np.arange(len(group_a)), times)
    b = np.arange(len(a)) + np.repeat((np.cumsum(kinds) - kinds)[group_a] - (np.cumsum(times) - times), times)
    found.append((doc[group_a[a]], ids_a[a] << 32 | ids_b[b], counts_a[a] * counts_b[b]))
    return tuple(map(np.concatenate, zip(*found)))


def _totals(doc: np.ndarray, pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each document and pair; also the list of pairs that entries point to."""
    at, pairs = pd.factorize(pair)
    entries, where = np.unique(doc * max(len(pairs), 1) + at, return_inverse=True)
    doc, at = np.divmod(entries, max(len(pairs), 1))
    return doc, at, np.bincount(where, n, len(entries)).astype(np.int64), pairs


class _Aligner:
    """Aligns the tokens of texts, slice by slice."""

    def __init__(self, first_path: str, second_path: str):
        self.sides = [ByteTokens(p) if p.endswith(".json") else PieceTokens(p) for p in (first_path, second_path)]
        self.sizes = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        # How an id is written inside its side of a group, and at the end of that.
        self.written = [b"%d%s" % (i, sign) for side, end in zip(self.sides, (b"|", b";"))
                        for i in range(len(side.bytes)) for sign in (b",", end)]

    def align(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes], tuple[np.ndarray, ...]]:
        """Numbers of first tokens, second tokens and groups of each text, the groups as text, and the links."""
        spelled = [t.decode() for t in texts]
        encoded = [side.encode(spelled) for side in self.sides]
        for k, text in enumerate(texts):
            whole = b" " + text
            if not text or any(not side.lossless and b"".join(map(side.bytes.__getitem__, ids[k])) != whole
                               for side, ids in zip(self.sides, encoded)):
                for ids in encoded:
                    ids[k] = []
        first, second = map(_side, encoded, self.sizes)
        closing = closing_tokens(first, second)
        groups = tuple(np.cumsum(c) - c for c in closing)
        ids = tuple(side["token"].to_numpy() for side in (first, second))
        doc = first["doc"].to_numpy()[closing[0]]
        counts = [np.bincount(d, minlength=len(texts)) for d in (first["doc"], second["doc"], doc)]
        # Tokens group by group, the first side's ahead.
        n_a, n_b = (np.bincount(g, minlength=len(doc)) for g in groups)
        codes = np.empty(len(first) + len(second), np.int64)
        codes[np.arange(len(first)) + (np.cumsum(n_b) - n_b)[groups[0]]] = 2 * ids[0] + closing[0]
        codes[np.arange(len(second)) + np.cumsum(n_a)[groups[1]]] = 2 * (ids[1] + len(self.sizes[0])) + closing[1]
        edges = np.cumsum([0, *(counts[0] + counts[1])])
        texts = [b"".join(map(self.written.__getitem__, codes[a:b].tolist()))[:-1] for a, b in zip(edges, edges[1:])]
        return counts, texts, _links(ids, groups, doc)


@lru_cache(maxsize=2)
def _aligner(first_path: str, second_path: str) -> _Aligner:
    return _Aligner(first_path, second_path)


_KEPT = ("id", "n_a", "n_b", "n_groups", "groups")


def _blocks(first_path: str, second_path: str, shorten: Shorten | None,
            block_links: int) -> Callable[[Batches], Batches]:
    """Make blocks: one row with all documents, their linked pairs and the list of pairs."""
    def block_of(parts: list[tuple[pa.StructArray, tuple[np.ndarray, ...]]]) -> pa.RecordBatch:
        first = np.cumsum([0, *(len(docs) for docs, _ in parts)])
        doc, at, links, pairs = _totals(
            np.concatenate([d + f for (_, (d, *_)), f in zip(parts, first)]),
            np.concatenate([pairs[at] for _, (_, at, _, pairs) in parts]), np.concatenate([x[2] for _, x in parts]))
        row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [row(pa.concat_arrays([docs for docs, _ in parts])),
             row(pa.array(np.bincount(doc, minlength=first[-1]), pa.int32())), row(pa.array(at, pa.int32())),
             row(pa.array(links)), row(pa.array(pairs)),
             row(pa.array(np.bincount(at, minlength=len(pairs)), pa.int32()))],
            ["docs", "n_pairs", "pair_at", "links", "pairs", "n_docs"])

    def blocks(batches: Batches) -> Batches:
        aligner, parts, size = _aligner(first_path, second_path), [], 0
        for batch in batches:
            for rows, texts in W.slices(batch, "text", SLICE_BYTES):
                counts, groups, links = aligner.align(texts)
                groups = [shorten(g) if shorten and g else g.decode() for g in groups]
                docs = pa.StructArray.from_arrays(
                    [rows.column("id"), *map(pa.array, counts), pa.array(groups, pa.string())], _KEPT)
                parts.append((docs, _totals(*links)))
                size += len(parts[-1][1][0])
                if size >= block_links:
                    yield block_of(parts)
                    parts, size = [], 0
        if parts:
            yield block_of(parts)
    return blocks


def _summed(block: pa.Table, known: pa.Table) -> pa.Table:
    """Each document's sums over its links, from a block and the frequencies of its pairs."""
    docs, n_pairs, at, links = (
        block.column(c).combine_chunks().flatten() for c in ("docs", "n_pairs", "pair_at", "links"))
    place, count, best = (known.column(c).to_numpy() for c in ("place", "count", "best"))
    of_pair = np.zeros((2, len(place)), np.int64)
    of_pair[:, place] = count, best
    at, links = at.to_numpy(), links.to_numpy()
    total = np.zeros((3, len(links) + 1), np.int64)
    np.cumsum([links, links * of_pair[1, at], links * of_pair[0, at]], axis=1, out=total[:, 1:])
    ends = np.concatenate([[0], np.cumsum(n_pairs.to_numpy())])
    return pa.Table.from_arrays(
        [*(docs.field(c) for c in _KEPT), *(pa.array(t) for t in total[:, ends[1:]] - total[:, ends[:-1]])],
        [*_KEPT, "n_links", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id",
                 text_col: str = "text", *, shorten: Shorten | None = None,
                 block_links: int = BLOCK_LINKS) -> DataFrame:
    """Group and link the tokens of two tokenizers where they stand for the same bytes.

    A file that ends in ``.json`` is a byte-level BPE for ``tokenizers``, any
    other a SentencePiece model. Returns a row per row of ``docs``: the id, the
    numbers of tokens ``n_a`` and ``n_b`` and of ``n_groups``, and ``groups``,
    their ids, such as ``a1,a2|b1;a3|b2,b3``. That is several times as long as
    the text; ``shorten`` can make something else of it, such as a digest.

    ``n_links`` is the number of linked token pairs, ``n_best`` how many of
    them are the most frequent ones of their first id (ties included), and
    ``count_sum`` the sum of their frequencies. The frequency of an id pair is
    the number of rows that have it linked at least once.

    Texts that are NULL or empty, or that a tokenizer doesn't give back byte by
    byte, have no tokens and empty ``groups``. Ids may be NULL or repeat; other
    columns are ignored. Texts may be of any length; a single one has to fit a
    task's memory about 100 times.
    """
    scratch = Scratch(docs.sparkSession, "links")
    id_type = dict(docs.dtypes)[id_col]
    blocks = scratch.save(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_blocks(first_path, second_path, shorten, block_links),
                    f"docs array<struct<id: {id_type}, n_a: long, n_b: long, n_groups: long, groups: string>>, "
                    "n_pairs array<int>, pair_at array<int>, links array<long>, pairs array<long>, n_docs array<int>")
        .withColumn("block", F.expr("uuid()")), **ONE_BY_ONE)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.n_docs").alias("n"))
    counts = listed.groupBy("pair").agg(F.sum("n").alias("count"))
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("most"))
    counts = counts.withColumn("first_id", first_id).join(most, "first_id").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    known = listed.drop("n").hint("merge").join(counts, "pair").select(
        F.col("block").alias("of_block"), "place", "count", "best")
    # Cogrouped, a task holds one block at a time, however many it gets.
    return (blocks.drop("pairs", "n_docs").groupBy("block").cogroup(known.groupBy("of_block"))
            .applyInArrow(_summed, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, n_links long, "
                                   "n_best long, count_sum long")
            .withColumnRenamed("id", id_col))
