"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Works on merge-type (BPE) models with byte fallback. A word's characters are
merged pair by pair in the order of the pieces' scores, from an agenda; with
dropout, each candidate merge is skipped with a fixed probability, which gives
the same word different pieces in different places. Every place of every text
has draws of its own, hashed from the seed, the text's keys and the place, so a
rerun gives the same pieces.

What a word becomes depends only on which of its candidates, counted as they
come up, are skipped. So the draws are the gaps between skips, and places where
a word skips the same candidates share one encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm import words as W

Batches = Iterator[pa.RecordBatch]

# The character that stands for a space in pieces.
SPACE = "▁"
# Merges stay within these parts of a text.
_PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
# What stands for a space character of the pieces that a text itself holds.
LITERAL = "\0" + SPACE
# Parts up to these lengths are merged many at a time.
SHORT = (4, 7, 10, 14, 20, 32)
_WORD = (1 << 64) - 1
# Merging takes about 400 times a text's bytes, so the slices are small.
SLICE_BYTES = 1 << 19


def ragged_take(values: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values of the given rows, where row i has the next ``counts[i]`` values."""
    first = np.cumsum(counts) - counts
    n = counts[rows]
    return values[np.repeat(first[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


class PieceModel:
    """Pieces of a model file, and the encoding of single words."""

    def __init__(self, path: str, seed: int = 0, dropout: float = 0.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.id_of_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.id_of = {model.id_to_piece(i): i for i in plain}
        self.cost = {p: -model.get_score(i) for p, i in self.id_of.items()}
        if len(self.id_of_byte) < 256 or any(map(_CROSSING.search, self.id_of)):
            raise ValueError(f"{path} lacks byte pieces, or has pieces that reach across words")
        self.seed, self.dropout = seed, dropout
        self.log_merged = np.log1p(-dropout) if dropout < 1 else -np.inf
        self.literal = [self.id_of_byte[b] for b in SPACE.encode()]
        # The same as arrays: pieces of single characters, costs, and what pairs of pieces make.
        self.size = model.get_piece_size()
        kind = np.int32 if self.size**2 < 1 << 31 else np.int64
        self.id_of_point = np.full(0x110000, -1, kind)
        self.cost_of = np.full(self.size + 1, np.inf, np.float32)
        pairs = {}
        for piece, i in self.id_of.items():
            self.cost_of[i] = self.cost[piece]
            if len(piece) == 1:
                self.id_of_point[ord(piece)] = i
            for k in range(1, len(piece)):
                if piece[:k] in self.id_of and piece[k:] in self.id_of:
                    pairs[self.id_of[piece[:k]] * self.size + self.id_of[piece[k:]]] = i
        self.pairs = np.array(sorted(pairs), kind)
        self.made = np.array([pairs[p] for p in self.pairs.tolist()], kind)

    def gap(self, key, n: int):
        """How many candidates are merged between a place's skips ``n - 1`` and ``n``.

        Takes a Python integer or an array of unsigned 64-bit ones as the key.
        """
        h = (key * 0x9E3779B97F4A7C15 + (self.seed << 16 ^ n)) & _WORD
        h = (h ^ h >> 30) * 0xBF58476D1CE4E5B9 & _WORD
        h = (h ^ h >> 27) * 0x94D049BB133111EB & _WORD
        # With 32 bits no logarithm comes so close to a whole number that rounding matters.
        return np.floor(np.log(((h >> 32) + 1) / (1 << 32)) / self.log_merged)

    def encode_part(self, part: str, key: int = 0) -> list[int]:
        """Piece ids of one part of a text, with the skips that the key draws."""
        return self._encode(part, key if self.dropout else None)[0]

    def _encode(self, part: str, key: int | None) -> tuple[list[int], int]:
        """Piece ids of a part, and how many candidates came up; no key means no skips."""
        if part == LITERAL:
            return self.literal, 0
        n, cost = len(part), self.cost
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        agenda = [(cost[p], i, i + 1, i + 2) for i in range(n - 1) if (p := part[i:i + 2]) in cost]
        heapify(agenda)
        seen = skips = 0
        skip = np.inf if key is None else self.gap(key, 0)
        while agenda:
            _, i, j, k = heappop(agenda)
            if end[i] != j or j >= n or end[j] != k:
                continue
            seen += 1
            if seen > skip:
                skips += 1
                skip = seen + self.gap(key, skips)
                continue
            end[i], end[j] = k, 0
            if k < n:
                before[k] = i
                if (p := part[i:end[k]]) in cost:
                    heappush(agenda, (cost[p], i, k, end[k]))
            if (h := before[i]) >= 0 and (p := part[h:k]) in cost:
                heappush(agenda, (cost[p], h, i, k))
        ids, i = [], 0
        while i < n:
            piece = self.id_of.get(part[i:end[i]])
            ids += [piece] if piece is not None else [self.id_of_byte[b] for b in part[i].encode()]
            i = end[i]
        return ids, seen

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that two pieces make, or -1; -1 stands for no piece."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.made[at], -1)

    def _encode_short(self, symbols: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short parts at a time, each row as ``encode_part`` does it.

        A row of ``skips`` has the numbers of the candidates to skip. Returns
        the pieces, and how many candidates came up.

        A row holds the pieces of a part's characters, then -1, at least twice.
        Its row of ``cost`` is the agenda: the cost of merging the symbol that
        starts there with the next one, infinite where that can't be.
        """
        n, width = symbols.shape
        end = np.tile(np.arange(1, width + 1, dtype=np.int32), n)
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), n)
        made = np.full((n, width), -1, symbols.dtype)
        made[:, :-1] = self._merged(symbols[:, :-1], symbols[:, 1:])
        cost = self.cost_of[made]
        symbols, made = symbols.ravel(), made.ravel()
        row, seen = np.arange(n), np.zeros(n, np.int64)
        while len(row):
            i = cost[row].argmin(1)
            base = row * width
            flat = cost.reshape(-1)
            going = flat[base + i] < np.inf
            row, base, i = row[going], base[going], i[going]
            number = seen[row]
            seen[row] += 1
            j = end[base + i]
            k = end[base + j]
            if skips.shape[1]:
                skipped = (skips[row] == number[:, None]).any(1)
                flat[(base + i)[skipped]] = np.inf
                base, i, j, k = (x[~skipped] for x in (base, i, j, k))
            at, after = base + i, base + k
            # Before the first symbol comes the row's last place, which is empty.
            ahead = base + before[at] % width
            piece = made[at]
            symbols[at], symbols[base + j] = piece, -1
            end[at], before[after], flat[base + j] = k, i, np.inf
            for first, pair in ((at, (piece, symbols[after])), (ahead, (symbols[ahead], piece))):
                made[first] = self._merged(*pair)
                flat[first] = self.cost_of[made[first]]
        return symbols.reshape(n, width), seen

    def _encode_cases(self, parts: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of short parts in a row, their counts, and how many candidates came up.

        The last is -1 for parts that are not short or need byte pieces; these get no pieces.
        """
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        counts, seen = np.zeros(len(parts), np.int64), np.full(len(parts), -1)
        order, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for least, most in zip((0, *SHORT), SHORT):
            rows = np.flatnonzero((lengths > least) & (lengths <= most))
            for chunk in np.array_split(rows, len(rows) // 20_000 + 1):
                points = parts[chunk].astype(f"U{most}").view(np.uint32).reshape(-1, most)
                inside = np.arange(most) < lengths[chunk, None]
                symbols = np.where(inside, self.id_of_point[points], self.id_of_point.dtype.type(-1))
                plain = ((symbols >= 0) == inside).all(1)
                chunk = chunk[plain]
                ids, seen[chunk] = self._encode_short(
                    np.pad(symbols[plain], ((0, 0), (0, 2)), constant_values=-1), skips[chunk])
                counts[chunk] = (ids >= 0).sum(1)
                order.append(chunk)
                found.append(ids[ids >= 0])
        order = np.concatenate(order)
        back = np.argsort(order)
        return ragged_take(np.concatenate(found), counts[order], back), counts, seen

    def encode_parts(self, parts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of many parts, joined, and the number of each part's ids.

        Each part gets what ``encode_part`` makes of it and its key. All parts
        start without skips; those that have one before their candidates end
        go on to the next round, which encodes each case of a part and its
        skips so far once.
        """
        keys = keys.astype(np.uint64)
        case, words = pd.factorize(np.array([*parts, None], object)[:-1])
        skips = np.empty((len(words), 0), np.int64)
        open_, at = np.arange(len(parts)), np.empty(len(parts), np.int64)
        skip = self.gap(keys, 0) if self.dropout else np.full(len(parts), np.inf)
        ids, counts, total = [], [], 0

        def add(new_ids: np.ndarray, new_counts: np.ndarray) -> int:
            nonlocal total
            ids.append(new_ids)
            counts.append(new_counts)
            total += len(new_counts)
            return total - len(new_counts)

        while len(open_):
            new_ids, new_counts, seen = self._encode_cases(words, skips)
            first = add(new_ids, new_counts)
            alone = seen[case] < 0
            if alone.any():
                # These come in the first round only.
                usual = {c: self._encode(words[c], None) for c in np.flatnonzero(seen < 0)}
                start = add(np.array([x for i, _ in usual.values() for x in i], np.int64),
                            np.array([len(i) for i, _ in usual.values()]))
                place = {c: start + k for k, c in enumerate(usual)}
                varied = []
                for u in np.flatnonzero(alone):
                    if skip[u] >= usual[case[u]][1]:
                        at[u] = place[case[u]]
                    else:
                        at[u] = total + len(varied)
                        varied.append(self._encode(words[case[u]], int(keys[u]))[0])
                add(np.array([x for i in varied for x in i], np.int64), np.array([len(i) for i in varied], np.int64))
            done = ~alone & (skip >= seen[case])
            at[open_[done]] = first + case[done]
            going = ~alone & ~done
            open_, case, skip = open_[going], case[going], skip[going].astype(np.int64)
            most = int(seen.max(initial=0)) + 1
            case, cases = pd.factorize(case * most + skip)
            words, skips = words[cases // most], np.column_stack([skips[cases // most], cases % most])
            skip = skip + 1 + self.gap(keys[open_], skips.shape[1])
        if not ids:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        counts = np.concatenate(counts)
        return ragged_take(np.concatenate(ids), counts, at), counts[at]


@lru_cache(maxsize=4)
def _model(path: str, seed: int = 0, dropout: float = 0.0) -> PieceModel:
    return PieceModel(path, seed, dropout)


def split_parts(text: str) -> list[str]:
    """Parts that merges don't leave, with a space added in front of the text.

    A space character of the pieces that the text itself holds is a part of
    its own, marked by a leading NUL, and is encoded as bytes.
    """
    if not text:
        return []
    if SPACE not in text:
        return _PARTS.findall(SPACE + text.replace(" ", SPACE))
    first, *rest = text.split(SPACE)
    parts = _PARTS.findall(SPACE + first.replace(" ", SPACE))
    for x in rest:
        parts += [LITERAL, *_PARTS.findall(x.replace(" ", SPACE))]
    return parts


def _encoder(path: str, dropout: float, seed: int) -> Callable[[Batches], Batches]:
    def encode(batches: Batches) -> Batches:
        model = _model(path, seed, dropout)
        for batch in batches:
            for rows, texts in W.slices(batch, "_text", SLICE_BYTES):
                split = [split_parts(t.decode()) for t in texts]
                n = np.fromiter(map(len, split), np.int64, len(split))
                first = np.cumsum(n) - n
                keys = np.repeat(rows.column("_key").to_numpy().view(np.uint64) - first.astype(np.uint64), n)
                ids, counts = model.encode_parts([p for x in split for p in x],
                                                 np.arange(n.sum(), dtype=np.uint64) + keys)
                ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(n)])]
                pieces = pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))
                names = [c for c in rows.schema.names if c not in ("_text", "_key")]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pieces], [*names, "pieces"])
    return encode


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                  use_cols: tuple[str, ...] = (), dropout: float = 0.1, seed: int = 7) -> DataFrame:
    """Add ``pieces``, the text's piece ids, to all columns.

    With ``dropout`` 0 the ids are the model's usual ones. Otherwise each
    candidate merge is skipped with this probability, drawn anew for each
    place of each text. A text is known by its id and ``use_cols``, which
    tell apart several uses of one document. NULL and empty texts have no
    pieces; rows equal in these columns and the text get equal pieces. An
    input column ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.withColumns({"_text": F.col(text_col), "_key": F.xxhash64(F.lit(seed), id_col, *use_cols)})
            .mapInArrow(_encoder(model_path, dropout, seed), f"{fields}, pieces array<int>"))


@lru_cache(maxsize=4)
def _piece_bytes(path: str) -> dict[int, bytes]:
    """What each piece of a model stands for in UTF-8."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i))}
    return {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in pieces.items()}


def _decoder(path: str) -> Callable[[Batches], Batches]:
    def decode(batches: Batches) -> Batches:
        table = _piece_bytes(path)
        for batch in batches:
            ids = (p.values.to_numpy().tolist() if p.is_valid else () for p in batch.column("pieces"))
            texts = [b"".join(map(table.__getitem__, i))[1:].decode() for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])
    return decode


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for, to all columns.

    The result equals the encoded text character by character; NULL and empty
    texts both give an empty one. An input column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoder(model_path), f"{fields}, decoded string")
