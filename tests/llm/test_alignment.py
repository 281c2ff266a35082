"""Token alignment against sets of byte offsets. All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from enginesense.llm.alignment import ByteTokens, PieceTokens, align_tokens

TEXTS = [
    "Plain words, and some more words.", "Plain words, and some more words.", "  spaces\n\n and\ttabs  ",
    "Überraschung où été 東京 🚗🚗 naïve", "<|endoftext|> <s> <unk> <0x41>", "a" * 997 + " " * 61 + "é" * 333,
    "one", "", None, "a ▁ that pieces take for a space", "x\x00y", " ", "tail " * 2_000,
]
SCHEMA = "doc_id long, text string, tokens string"


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(text: str | None, sides: list) -> list[tuple[list[int], list[int]]]:
    """Tokens between places where both sides end one; none if a side changes the text."""
    ends = []
    for side in sides:
        ids = side.encode([text])[0] if text else []
        if b"".join(side.bytes[i] for i in ids) != f" {text}".encode():
            return []
        at = 0
        ends.append([(at := at + len(side.bytes[i]), i) for i in ids])
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [tuple([i for e, i in side if start < e <= cut] for side in ends) for start, cut in zip([0, *cuts], cuts)]


def test_alignment(spark, paths):
    docs = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(2)
    got = align_tokens(docs, *paths)
    sides = [ByteTokens(paths[0]), PieceTokens(paths[1])]
    groups = [groups_of(t, sides) for t in TEXTS]
    links = [Counter(p for a, b in g for p in ((x, y) for x in a for y in b)) for g in groups]
    counts = Counter(p for n in links for p in n)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = [(i // 2 or None, sum(len(a) for a, _ in g), sum(len(b) for _, b in g),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g), n.total(),
             sum(k for p, k in n.items() if counts[p] == most[p[0]]), sum(k * counts[p] for p, k in n.items()))
            for i, (g, n) in enumerate(zip(groups, links))]
    rows = got.select("doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert not groups[9] and groups[4]


def test_blocks_are_held_one_by_one(spark, paths, tmp_dir, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 60)], SCHEMA)
    columns = ["doc_id", "n_links", "n_best", "count_sum"]
    whole = sorted(align_tokens(docs.coalesce(1), *paths).select(*columns).collect())
    monkeypatch.setattr("enginesense.llm.scratch.work_dir", lambda *_: tmp_dir)
    blocks = align_tokens(docs.repartition(8, "doc_id").coalesce(1), *paths, block_links=1)
    assert sorted(blocks.select(*columns).collect()) == whole
    groups = [f.metadata.row_group(k).num_rows for f in map(pq.ParquetFile, glob.glob(f"{tmp_dir}/0/*.parquet"))
              for k in range(f.num_row_groups)]
    assert len(groups) > 1 and set(groups) == {1}


def test_no_rows(spark, paths):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *paths).count() == 0
    nothing = align_tokens(spark.createDataFrame([(1, None, None)], SCHEMA), *paths, shorten=lambda g: "short")
    assert tuple(nothing.first()) == (1, 0, 0, 0, "", 0, 0, 0)


def test_same_ids_as_the_file_says(paths):
    usual = Tokenizer.from_file(paths[0])
    usual.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert ByteTokens(paths[0]).encode(texts) == [usual.encode(f" {t}").ids for t in texts]
