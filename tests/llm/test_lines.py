"""Removal of aligned lines against plain comparisons. All texts are made up for the tests."""

import random

from enginesense.llm.lines import align, remove_common_lines

A, B, C = "a line of words", "another line of words", "three more words"


def removed(spark, texts, schema="doc_id long, text string"):
    rows = remove_common_lines(spark.createDataFrame(texts, schema).repartition(3)).collect()
    return {r.doc_id: (r.text, r.n_removed_lines) for r in rows}


def longest_common(a, b):
    """Length of the longest common subsequence."""
    best = [0] * (len(b) + 1)
    for x in a:
        before = best[:]
        for j, y in enumerate(b):
            best[j + 1] = before[j] + 1 if x == y else max(before[j + 1], best[j])
    return best[-1]


def test_alignment():
    assert align([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert align([1, 7, 2, 7, 3], [4, 7, 5, 7, 6]) == [(1, 1), (3, 3)]
    assert align([], [1]) == []


def test_common_lines(spark):
    """White space, NULL and empty texts, rows without an id, and columns with names like internal ones."""
    texts = [(1, f"{A}\n{B}\nx", 1), (2, f"own line of words\n {A}\n{B}", 2), (3, f"x\n{A}", 3),
             (4, None, 4), (5, "", 5), (None, A, 6), (7, "", 7), (3, f"x\n{A}", 3)]
    table = spark.createDataFrame(texts, "doc_id long, text string, _gone long")
    got = remove_common_lines(table).collect()
    assert sorted((r["_gone"], r.text or "") for r in got) == [
        (1, texts[0][1]), (2, "own line of words"), (3, "x"), (3, "x"), (4, ""), (5, ""), (6, A), (7, "")]
    assert {r.doc_id: r.n_removed_lines for r in got if r.n_removed_lines} == {2: 2, 3: 1}


def test_repeated_swapped_and_short_lines(spark):
    menu = "soup\nfresh bread\ntea"
    got = removed(spark, [
        (1, f"p\n{A}\nq\n{A}\nr"), (2, f"s\n{A}\nt\n{A}\nu"), (3, f"monday\n{menu}\nend"),
        (4, f"friday\n{menu}\nclosed"), (5, f"{B}\n{C}"), (6, f"{C}\n{B}"), (7, f"{C}\n{B}"), (8, f"{C}\n{C}\n{C}")])
    assert got[2] == ("s\nt\nu", 2) and got[4] == ("friday\nclosed", 3)
    assert got[6][1] == 1, "one alignment takes one of two swapped lines"
    assert got[7] == ("", 2), "the next holder has what the first left"
    assert got[8][0] == "", "three earlier texts have the line once each"


def test_pairs_lose_their_longest_common_part(spark):
    """Pairs of texts that share lines with each other only."""
    draw, texts, want = random.Random(3), [], {}
    for pair in range(40):
        pool = [f"line {pair} {k}" for k in range(12)]
        a, b = (draw.sample(pool, draw.randrange(13)) for _ in range(2))
        if pair % 2:
            b = [x for x in a if draw.random() < 0.7] + draw.sample([x for x in pool if x not in a], 12 - len(a))
        texts += [(2 * pair, "\n".join(a)), (2 * pair + 1, "\n".join(b))]
        want[2 * pair] = 0
        want[2 * pair + 1] = longest_common(a, b)
    assert {i: n for i, (_, n) in removed(spark, texts).items()} == want


def test_every_earlier_holder_is_aligned(spark):
    """A line may stay only if each earlier text that holds it was aligned with another line of the text."""
    draw = random.Random(5)
    pool = [f"shared line {k}" for k in range(8)]
    lines = [[draw.choice([*pool, f"own line {i} {k}"]) for k in range(draw.randrange(1, 14))] for i in range(80)]
    got = removed(spark, [(i, "\n".join(x)) for i, x in enumerate(lines)])
    for i, mine in enumerate(lines):
        left = got[i][0].split("\n") if len(mine) > got[i][1] else []
        assert len(left) == len(mine) - got[i][1]
        gone = list(mine)
        for x in left:
            gone.remove(x)
        earlier = [set(x) for x in lines[:i]]
        assert all(any(x in e for e in earlier) for x in gone)
        assert all(e & set(gone) for e in earlier if e & set(left))
