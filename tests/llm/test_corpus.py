"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, ids and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from enginesense.llm import near
from enginesense.llm.components import connected_components
from enginesense.llm.files import file_splits
from enginesense.llm.lines import remove_common_lines
from enginesense.llm.mixing import mix_sources, mixed_texts
from enginesense.llm.near import near_duplicates
from enginesense.llm.pieces import PieceModel, decode_pieces, encode_pieces, split_parts
from enginesense.llm.quality import FEATURES, fit_quality, judge_quality
from enginesense.llm.scratch import Scratch
from enginesense.llm.sharding import shard_of, shuffled_shards
from enginesense.llm.substrings import remove_repeats
from enginesense.llm.tokens import token_counts
from enginesense.llm.trees import fit_trees
from enginesense.llm.vectors import top_inner_products
from enginesense.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, bucket string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeé", k=4)) + draw.choice(["", "", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain texts, exact and near copies, a shared passage, and odd texts."""
    draw = random.Random(3)
    base = [some_words(draw, n) for n in (60, 90, 120, 40, 3000)]
    passage = some_words(draw, 50)
    near = [" ".join(w if draw.random() > 0.02 else "changed" for w in base[2].split(" ")) for _ in range(12)]
    odd = [None, "", " \n\t ", "one", "one", "▁ two  words\n", "x" * 5000, "ÀÉ  b c", "a\x0bb\x0cc\rd"]
    shared = [f"{some_words(draw, 30)} {passage} {some_words(draw, 30)}" for _ in range(3)]
    return dict(enumerate([*base, base[0], base[0], *near, *odd, *shared, f"{passage} {passage}"], 5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "s1", "s2", "é"][i % 4], "b", "c") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "text without an id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"), Scratch(spark, "test"))
    assert dict(got.collect()) == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs, words=width).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_links_across_blocks(spark, monkeypatch):
    """A bucket of texts around the threshold, compared a few members at a time."""
    monkeypatch.setattr(near, "BLOCK", 7)
    draw = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    texts = {}
    for i in range(40):
        words = list(base)
        for k in draw.sample(range(200), i % 5):
            words[k] = f"x{i}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(w[k:k + 5]) for k in range(196)} for i, t in texts.items() for w in [t.split()]}
    expected = {(a, b) for a in sets for b in sets
                if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert 0 < len(expected) < 780

    scratch = Scratch(spark, "blocks")
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    signed = rows.mapInArrow(near._signer(5, 400, 7), "id long, n_shingles long, same binary, signature binary")
    members = signed.select(F.lit(1).alias("bucket"), F.lit(0).alias("band"), "id", "n_shingles")
    alone = rows.select("id", F.col("id").alias("component_id"))
    apart = near._still_apart(members, alone, scratch).join(signed.select("id", "signature"), "id")
    full = rows.mapInArrow(near._set_maker(5), "id long, shingles binary")
    links = near._cross_links(apart, full, 80, 8, near._looks(400, 80, 1e-6)).collect()
    assert sorted((min(r.a, r.b), max(r.a, r.b)) for r in links) == sorted(expected)


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for i, w in words.items():
        gone = {k + d for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for d in range(35)}
        assert rows[i].n_removed == len(gone)
        assert rows[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert rows[None].kept_text == "text without an id"


def test_monotone_trees():
    x = np.random.default_rng(1).uniform(size=(600, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.8)).astype(float)
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.9)])
    model = fit_trees(x, y, [1, 0])
    assert (np.diff(model.probability(line)) >= 0).all()
    assert ((fit_trees(x, y, [0, 0]).probability(x) > 0.5) == y).mean() > 0.95
    assert np.isfinite(fit_trees(np.empty((0, 2)), np.empty(0), [0, 0]).probability(x)).all()


def test_quality(spark, small, docs):
    tables = [spark.read.parquet(os.path.join(small, f"{t}.parquet")) for t in ("documents", "labels")]
    held_out = F.col("doc_id") % 4 == 0
    model = fit_quality(tables[0], tables[1].where(~held_out))
    judged = judge_quality(tables[0], model).join(tables[1].where(held_out & F.col("quality").isNotNull()), "doc_id")
    right = judged.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.85
    rows = {r.doc_id: r for r in judge_quality(docs, model).collect()}
    assert rows[19 + 5].n_words == 0 and rows[19 + 5].base_failed and len(FEATURES) == 9


def test_mix(docs, texts):
    plan = mix_sources(docs, block_words=16)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(2), block_words=16).collect()))
    taken, size, target = Counter(), {}, {}
    for r in rows:
        size[r.doc_id], target[r.source] = r.size, r.target
        taken[r.doc_id, r.source] += r.n_words if r.slot is not None else 0
    assert all(n <= 2 * size[i] for (i, _), n in taken.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, wanted in target.items():
        assert abs(sum(n for (_, s), n in taken.items() if s == source) - wanted) <= 32
    pieces = mixed_texts(docs, block_words=100_000).collect()
    assert pieces and all(p.text == texts[p.doc_id] for p in pieces)


def test_shards(docs):
    rows = shuffled_shards(docs, shards=3, bucket_bytes=2000).withColumn("grown", shard_of(F.col("doc_id"), 4)).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown in (r.shard, 3) for r in rows)


def test_pieces(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    usual = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path, dropout=0).collect():
        if "▁" not in (r.text or ""):
            assert r.pieces == usual.encode(r.text or "")
    varied = decode_pieces(encode_pieces(docs, path, dropout=0.3), path).collect()
    assert all(r.decoded == (r.text or "") for r in varied)
    model = PieceModel(path, 7, 0.3)
    parts = [p for t in texts.values() for p in split_parts(t or "") if "\0" not in p]
    ids, counts = model.encode_parts(parts, np.arange(len(parts)) % 8)
    alone = [model.encode_part(p, i % 8) for i, p in enumerate(parts)]
    assert ids.tolist() == [x for a in alone for x in a] and counts.tolist() == [len(a) for a in alone]


def test_dropout_at_every_place(spark):
    """Each place draws its own skips, so a word's pieces vary as often as its merges allow."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = PieceModel(path, 7, 0.1)
    ids, counts = model.encode_parts(["▁th"] * 20_000 + ["▁international"] * 20_000, np.arange(40_000))
    first = np.cumsum(counts) - counts
    usual = len(PieceModel(path).encode_part("▁th"))
    # Two merges make this word; the first is skipped in a tenth of all places.
    assert usual == 1 and 0.09 < (counts[:20_000] > 1).mean() < 0.2
    assert len({tuple(ids[a:a + n]) for a, n in zip(first[20_000:], counts[20_000:])}) > 50
    rows = spark.createDataFrame([(1, "international " * 40, k) for k in range(12)], "doc_id long, text string, slot int")
    uses = encode_pieces(rows, path, use_cols=("slot",)).collect()
    assert len({tuple(r.pieces) for r in uses}) == 12
    assert len({tuple(r.pieces) for r in encode_pieces(rows, path).collect()}) == 1


def test_passages_of_rows_without_id(spark):
    """They stay whole, but other rows lose what they share with them."""
    shared = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, f"own {shared} end"), (None, shared), (2, "short text")], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()} == {
        1: (50, "own end"), None: (0, shared), 2: (0, "short text")}


def test_splits_are_read_in_many_tasks(spark):
    splits = file_splits(spark.createDataFrame([("a", 1000), ("b", 0), (None, 5)], "path string, length long"), 10)
    tasks = splits.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.start, r.end) for r in tasks) == [(i, i + 10) for i in range(0, 1000, 10)]
    assert len({r.task for r in tasks}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("block_bytes", [2, 6, 64, 1 << 20])
def test_token_counts(spark, tmp_dir, block_bytes):
    files = {"a": [1, 2, 0, 0, 3, 0], "b": [4] * 30 + [0, 5, 5], "c": []}
    rows = []
    for name, tokens in files.items():
        path = os.path.join(tmp_dir, name)
        np.array(tokens, np.uint16).tofile(path)
        rows.append((path, 2 * len(tokens)))
    got = token_counts(spark.createDataFrame([*rows, (None, 5)], "path string, length long"), 0, block_bytes=block_bytes)
    assert sorted((os.path.basename(r.path), r.ordinal, r.n_tokens, r.closed) for r in got.collect()) == [
        ("a", 0, 2, True), ("a", 1, 0, True), ("a", 2, 1, True), ("b", 0, 30, True), ("b", 1, 2, False)]


@pytest.mark.parametrize("split_bytes", [100, 3000, 1 << 20])
def test_archives(spark, tmp_dir, split_bytes):
    same, magic = "<p>é</p>" * 200, "\x1f\x8b\x08 WARC/1.1" * 100
    pages = [(1, "http://a", same), (2, None, same), (9, "http://b", same), (3, "u", None), (4, "u", ""), (5, "u", magic)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1),
                           tmp_dir, Scratch(spark, "test"))
    rows = {int(r.record_id[10:-1]): r for r in read_archives(files, split_bytes=split_bytes).collect()}
    assert {i: bytes(r.payload).decode() for i, r in rows.items() if r.record_type == "response"} == {
        9: same, 3: "", 4: "", 5: magic}
    assert rows[1].refers_to == rows[2].refers_to == "<urn:page:9>"
    assert rows[1].payload_bytes == len(same.encode())


def test_top_inner_products(spark):
    draw = np.random.default_rng(2)
    points = [(i, [float(v) for v in draw.integers(-5, 6, 6)]) for i in range(400)] + [(1000 + i, [5.0] * 6) for i in range(60)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 6), (2003, [])]
    table = spark.createDataFrame([*points, *odd], "id long, vector array<double>")
    got = top_inner_products(table, table.where("id % 20 = 0"), 7, shard_rows=90, block_rows=8).collect()
    for i, v in points:
        if i % 20 == 0:
            best = sorted((-np.dot(v, w), j) for j, w in points if j != i)[:7]
            mine = sorted((r["rank"], r.id, r.score) for r in got if r.query_id == i)
            assert mine == [(k, j, -s) for k, (s, j) in enumerate(best, 1)]


def test_empty_tables(spark, nothing, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    model = fit_quality(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (near_duplicates(nothing), remove_repeats(nothing), remove_common_lines(nothing),
                   mix_sources(nothing), mixed_texts(nothing), shuffled_shards(nothing),
                   decode_pieces(encode_pieces(nothing, path), path), judge_quality(nothing, model),
                   top_inner_products(vectors, vectors),
                   read_archives(write_archives(pages, tmp_dir, Scratch(spark, "test")))):
        assert result.count() == 0
