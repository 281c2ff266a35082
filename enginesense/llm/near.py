"""Near-duplicate documents by MinHash bands and sequential Bayesian checks.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form groups, and the group's smallest
id stays. Steps:

1. Every text gives a MinHash signature. Texts with the same words are copies
   of their smallest id and only that one goes on.
2. Signature bands deal the documents into buckets. A bucket does not compare
   all pairs: its members are compared with one pivot first, then, where a
   bucket still spans several groups, with a second pivot from its largest
   group, and only what is still apart after that is compared pair by pair.
   Two documents of a bucket that never met are thus in one group already.
3. A candidate pair's signatures are compared in batches. After each batch the
   pair is dropped if, given the matches so far, the probability that its
   similarity reaches the threshold is below ``miss``.
4. The survivors' full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm import words as W
from enginesense.llm.components import connected_components
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# Signature values compared between two looks at the posterior.
BATCH = 20
# Members of a bucket, and shingles of theirs, that are compared pair by pair
# with as many others at a time.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and the
    texts' offsets in that array.

    A-Z count as a-z. A text with fewer than ``width`` words has one shingle,
    its whole word sequence; one without words has none.
    """
    words, offsets = W.split_words([t.lower() for t in texts])
    hashes = W.hash_words(words)
    starts = W.window_starts(offsets, width)
    shingles = W.window_hashes(hashes, width)[starts] if len(starts) else np.empty(0, np.uint64)
    owner = W.text_of(starts, offsets)
    n = np.diff(offsets)
    short = np.flatnonzero((n > 0) & (n < width))
    whole = [xxhash.xxh3_64_intdigest(b" ".join(words[offsets[i]:offsets[i + 1]]), 1) for i in short]
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=len(texts))
    return shingles[new], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def _signer(width: int, size: int, seed: int) -> Callable[[Batches], Batches]:
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 32, size, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, size, dtype=np.uint32)

    def sign(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in W.slices(batch, "text"):
                shingles, offsets = shingle_sets(texts, width)
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                signs = np.zeros((len(texts), size), np.uint8)
                if len(full):
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k in range(size):
                        least = np.minimum.reduceat(short * factors[k] + shifts[k], offsets[full])
                        signs[full, k] = least & np.uint32(0xFF)
                same = [xxhash.xxh3_128_digest(b" ".join(t.lower().split())) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(n), pa.array(same, pa.binary()),
                     pa.array([s.tobytes() for s in signs], pa.binary())],
                    ["id", "n_shingles", "same", "signature"])
    return sign


def _set_maker(width: int) -> Callable[[Batches], Batches]:
    def make(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in W.slices(batch, "text"):
                shingles, offsets = shingle_sets(texts, width)
                sets = [shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])
    return make


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Matches needed among ``compared`` signature values to keep a pair.

    With a uniform prior the similarity's posterior after m matches of n is
    Beta(m + 1, n - m + 1), and the probability that it reaches the threshold
    is that of at most m successes in n + 1 draws at the threshold.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold**m * (1 - threshold)**(compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _looks(size: int, percent: int, miss: float) -> list[tuple[int, int]]:
    """Ends of the batches of signature values, with the matches needed so far."""
    return [(end, least_matches(end, percent / 100, miss)) for end in [*range(BATCH, size, BATCH), size]]


def _alike(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray,
           looks: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of rows i of ``a`` and j of ``b`` stay after all looks."""
    alive, matches, start = np.arange(len(i)), np.zeros(len(i), np.int64), 0
    for end, least in looks:
        matches += (a[i, start:end] == b[j, start:end]).sum(1)
        stay = matches >= least
        alive, matches, i, j = (x[stay] for x in (alive, matches, i, j))
        start = end
    return alive


def _screener(size: int, looks: list[tuple[int, int]]) -> Callable[[Batches], Batches]:
    def screen(batches: Batches) -> Batches:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                    .reshape(-1, size) for c in ("sign_a", "sign_b"))
            rows = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).take(pa.array(_alike(a, b, rows, rows, looks)))
    return screen


def _judge(percent: int) -> Callable[[Batches], Batches]:
    def judge(batches: Batches) -> Batches:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return judge


def _both(pairs: DataFrame, side: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``value`` of both documents of each pair as ``name_a``, ``name_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("id").alias(end), F.col(value).alias(f"{name}_{end}")), end)
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    words: int = 5, percent: int = 80, bands: int = 50, rows: int = 8,
                    miss: float = 1e-6, seed: int = 7) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` similarity.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (the row is that document).
    ``bands`` and ``rows`` shape the signature; the defaults leave a pair at
    80 % without a shared bucket about once in 10,000 cases, and seldom put
    documents together that only share a passage.

    Rows that share an id are one document. NULL, empty and blank texts have
    no shingles and stay alone. A NULL id is kept with a NULL group. Other
    columns of the input are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    size = bands * rows
    looks = _looks(size, percent, miss)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = scratch.save(texts.mapInArrow(
        _signer(words, size, seed), "id long, n_shingles long, same binary, signature binary"))

    filled = prints.where("n_shingles > 0 and id is not null")
    first = filled.groupBy("same").agg(F.min("id").alias("first"))
    copies = scratch.save(filled.select("id", "same").join(first, "same")
                          .select(F.col("id").alias("b"), F.col("first").alias("a")))
    signed = scratch.save(filled.join(copies.where("a = b").select(F.col("a").alias("id")).distinct(),
                                      "id", "left_semi").select("id", "n_shingles", "signature"))

    band = lambda b: F.xxhash64(b, F.substring(F.col("signature"), b * rows + 1, F.lit(rows)))
    dealt = signed.select(
        "id", "n_shingles",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)).alias("band", "bucket"))
    shared = (dealt.groupBy("bucket")
              .agg(F.count("id").alias("members"), F.min(F.struct("id", "n_shingles")).alias("pivot"))
              .where("members > 1"))
    members = scratch.save(dealt.join(shared, "bucket"))
    sets = scratch.save(texts.hint("merge").join(members.select("id").distinct(), "id", "left_semi")
                        .mapInArrow(_set_maker(words), "id long, shingles binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that are linked; columns a, n_a, b, n_b."""
        possible = (pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .where("a <> b").distinct())
        alike = _both(possible, signed, "signature", "sign").mapInArrow(
            _screener(size, looks), "a long, b long")
        return scratch.save(_both(alike, sets, "shingles", "set").mapInArrow(
            _judge(percent), "a long, b long"))

    links = copies.select("a", "b").union(confirmed(members.select(
        F.col("pivot.id").alias("a"), F.col("pivot.n_shingles").alias("n_a"),
        F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))))
    groups = connected_components(links, scratch)
    for links_of in (lambda apart: confirmed(_pivot_pairs(apart)), lambda apart: scratch.save(_cross_links(
            apart.join(signed.select("id", "signature"), "id"), sets, percent, rows, looks))):
        apart = _still_apart(members.where("members > 2"), groups, scratch)
        if apart.isEmpty():
            break
        more = links_of(apart).select("a", "b")
        if more.isEmpty():
            continue
        # A group's links to its smallest id stand for all links found so far.
        groups = connected_components(groups.select("id", "component_id").toDF("a", "b").union(more), scratch)
    return scratch.finish(
        prints.select("id", "n_shingles").join(groups, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _still_apart(members: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Members of buckets that span several groups, with each bucket's largest
    group and a pivot from it (``main``)."""
    placed = scratch.save(
        members.select("bucket", "band", "id", "n_shingles").join(groups, "id", "left")
        .withColumn("team", F.coalesce("component_id", "id")).drop("component_id"))
    teams = placed.groupBy("bucket", "team").agg(
        F.count("id").alias("size"), F.sum("n_shingles").alias("shingles"),
        F.min(F.struct(F.xxhash64("bucket", "id").alias("h"), "id", "n_shingles")).alias("pick"))
    split = (teams.groupBy("bucket")
             .agg(F.count("team").alias("teams"), F.sum("size").alias("members"), F.sum("shingles").alias("shingles"),
                  F.max(F.struct("size", "team", "pick")).alias("main"))
             .where("teams > 1"))
    return scratch.save(placed.join(split, "bucket"))


def _pivot_pairs(apart: DataFrame) -> DataFrame:
    """Each member outside its bucket's largest group, with that group's pivot."""
    return apart.where("team <> main.team").select(
        F.col("main.pick.id").alias("a"), F.col("main.pick.n_shingles").alias("n_a"),
        F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))


def _cross_links(apart: DataFrame, sets: DataFrame, percent: int, rows: int,
                 looks: list[tuple[int, int]]) -> DataFrame:
    """Links between a bucket's members in different groups.

    One side leaves out the bucket's largest group. Both are dealt into blocks
    of bounded size, and a task compares two blocks at a time whatever the
    bucket's size: first their signatures, then the full sets of the members
    that still have a possible partner. Only links leave it as rows. A pair
    that shares several buckets is compared in the one of the first band.
    """
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    mine, all_ = F.pmod(F.xxhash64("id"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    in_main = F.col("team") == F.col("main.team")
    row = ["id", "band", F.col("n_shingles").alias("n"), "team", in_main.alias("in_main"), "signature"]
    few = apart.where(~in_main).select("bucket", mine.alias("i"), all_.alias("j"), F.lit(True).alias("few"), *row)
    every = apart.select("bucket", all_.alias("i"), mine.alias("j"), F.lit(False).alias("few"), *row)

    def screen(cell: pd.DataFrame) -> pd.DataFrame:
        """Members with possible partners, each pair listed with one of the two."""
        a, b = cell[cell["few"]], cell[~cell["few"]]
        if a.empty or b.empty:
            return pd.DataFrame({"cell": [], "id": [], "partners": []}, dtype=object)
        na, nb, ta, tb, ia, ib = (x[c].to_numpy() for c in ("n", "team", "id") for x in (a, b))
        i, j = np.nonzero((ta[:, None] != tb) & (b["in_main"].to_numpy() | (ia[:, None] < ib))
                          & (100 * np.minimum(na[:, None], nb) >= percent * np.maximum(na[:, None], nb)))
        signs = [np.frombuffer(b"".join(x["signature"]), np.uint8).reshape(len(x), -1) for x in (a, b)]
        stay = _alike(*signs, i, j, looks)
        i, j = i[stay], j[stay]
        before = int(cell["band"].iloc[0]) * rows
        met = (signs[0][i, :before] == signs[1][j, :before]).reshape(len(i), before // rows, rows).all(2).any(1)
        partners = pd.Series(ib[j[~met]]).groupby(ia[i[~met]]).agg(list)
        others = np.setdiff1d(ib[j[~met]], partners.index)
        return pd.DataFrame({"cell": cell["cell"].iloc[0], "id": [*partners.index, *others],
                             "partners": [*partners, *([] for _ in others)]}, dtype=object)

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        """The listed pairs whose full sets are alike."""
        found = {i: np.frombuffer(s, np.uint64) for i, s in zip(cell["id"], cell["shingles"])}
        links = []
        for a, partners in zip(cell["id"], cell["partners"]):
            if len(partners):
                one, others = found[a], [found[b] for b in partners]
                sizes = np.array([len(x) for x in others])
                theirs = np.concatenate(others)
                shared = one[np.minimum(np.searchsorted(one, theirs), len(one) - 1)] == theirs
                both = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
                alike = 100 * both >= percent * (len(one) + sizes - both)
                links += [(a, b) for b in np.asarray(partners)[alike]]
        return pd.DataFrame(links, columns=["a", "b"])

    possible = (few.union(every).withColumn("cell", F.xxhash64("bucket", "i", "j"))
                .groupBy("cell").applyInPandas(screen, "cell long, id long, partners array<long>"))
    return possible.join(sets, "id").groupBy("cell").applyInPandas(link, "a long, b long")
