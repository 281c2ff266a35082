"""Document quality: fixed rules, then boosted trees over text statistics."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm import words as W
from enginesense.llm.trees import TreeModel, fit_trees

# Counts of a text. A repeated word lies in a window of eight words that
# occurs twice or more in the text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 8
_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_UPPER = re.compile(rb"[A-Z]")
_DIGITS = re.compile(rb"[0-9]")
_MARKS = re.compile(rb"[.,;:!?]")

# What the trees see, and the direction in which each may move the verdict.
FEATURES = {
    "symbols_per_char": -1, "dup_line_share": -1, "repeat_word_share": -1,
    "log_words": 0, "word_length": 0, "upper_per_char": 0, "digits_per_char": 0,
    "marks_per_word": 0, "distinct_word_share": 1,
}


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, how many words lie in a window that the text holds twice."""
    starts = W.window_starts(offsets, width)
    owner = W.text_of(starts, offsets)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(starts):
        keys = W.mix(W.window_hashes(hashes, width)[starts] + W.mix(owner.astype(np.uint64)))
        codes, _ = pd.factorize(keys)
        twice = starts[np.bincount(codes)[codes] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + width, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return inside[offsets[1:]] - inside[offsets[:-1]]


def text_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns ``COUNTS``) and tree features (``FEATURES``) of texts."""
    words, offsets = W.split_words(texts)
    hashes = W.hash_words(words)
    n = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), n)
    codes, _ = pd.factorize(W.mix(hashes + W.mix(owner.astype(np.uint64))))
    first = np.unique(codes, return_index=True)[1]
    distinct = np.bincount(owner[first], minlength=len(texts))
    repeats = repeated_words(hashes, offsets)
    counts, chars = np.zeros((len(texts), 5), np.int64), np.zeros((len(texts), 4), np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        letters = len(b"".join(words[offsets[i]:offsets[i + 1]]).decode())
        counts[i] = (n[i], letters, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeats[i])
        chars[i] = (len(_UPPER.findall(text)), len(_DIGITS.findall(text)),
                    len(_MARKS.findall(text)), len(lines))
    some, letters = np.maximum(n, 1), np.maximum(counts[:, 1], 1)
    features = np.column_stack([
        counts[:, 2] / letters, counts[:, 3] / np.maximum(chars[:, 3], 1), counts[:, 4] / some,
        np.log1p(n), counts[:, 1] / some, chars[:, 0] / letters, chars[:, 1] / letters,
        chars[:, 2] / some, distinct / some])
    return counts, features


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in W.slices(batch, "text"):
            features = text_statistics(texts)[1]
            yield pa.RecordBatch.from_arrays(
                [rows.column("good"), pa.array(list(features))], ["good", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> TreeModel:
    """Fit the trees on at most ``max_rows`` labelled documents.

    The documents with the smallest hashes of their ids are taken, so the
    sample is the same on every run. ``labels`` has doc_id and quality (1 for
    good); rows where either is NULL are left out.
    """
    sample = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text")
            .mapInArrow(_measure, "good int, features array<double>").toPandas())
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return fit_trees(x[order], rows["good"].to_numpy(float)[order], list(FEATURES.values()))


def _scorer(model: TreeModel, min_words: int, repeat_percent: int,
            least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in W.slices(batch, "text"):
                counts, features = text_statistics(texts)
                failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > repeat_percent * counts[:, 0])
                good = model.probability(features)
                columns = [*rows.columns, *map(pa.array, counts.T), pa.array(failed),
                           pa.array(~failed & (good >= least)), pa.array(good)]
                yield pa.RecordBatch.from_arrays(
                    columns, [*rows.schema.names, *COUNTS, "base_failed", "kept", "good_probability"])
    return score


def judge_quality(docs: DataFrame, model: TreeModel, *, min_words: int = 20,
                  repeat_percent: int = 30, least: float = 0.5) -> DataFrame:
    """Judge each document by fixed rules and the trees.

    Takes ``doc_id`` and ``text`` and returns them with the counts,
    ``base_failed`` (under ``min_words`` words, or more than
    ``repeat_percent`` % repeated words), the trees' ``good_probability`` and
    ``kept``. A NULL text counts as empty and fails; repeated rows are judged
    alike; other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scorer(model, min_words, repeat_percent, least),
        "doc_id long, text string, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, kept boolean, good_probability double")
