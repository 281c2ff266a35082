"""URL filter against a plain version of its two models. All URLs are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from enginesense.llm.urls import judge_urls, run_scores, split_url

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
SCHEMA = "page_id long, url string, verdict string, id string"


def test_split_and_rules(spark):
    want = {
        "HTTP://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/En#es/": ("example.org", "/En", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com?a=/de/": ("x.com", "", None, None),
        "http://org": ("org", "", None, None),
        "http://É.org/": ("É.org", "/", "org/", "allow"),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "no scheme.org/es/": ("", "", None, None),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "old", "kept") for i, u in enumerate([*want, *want])]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = want[r["url"]]
        assert (r["host"], r["path"], r["rule"], r["id"]) == (host, path, rule, "kept")
        assert r["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_run_scores(spark):
    draw, order = random.Random(2), 2
    runs = {"".join(draw.choices("abcé", k=order + 1)): (draw.choice([0, 0, 1, 5]), draw.choice([0, 1, 3]))
            for _ in range(60)}
    got = {r["run"]: r["score"] / 2**20 for r in run_scores(
        spark.createDataFrame([(r, *n) for r, n in runs.items()], "run string, good long, bad long"), order).collect()}

    def chance(run: str, side: int) -> float:
        if not run:
            return 1 / len({r[-1] for r in runs})
        after = defaultdict(Counter)
        for r, n in runs.items():
            after[r[-len(run):-1]][r[-1]] += n[side]
        seen = after[run[:-1]]
        kinds, total = sum(n > 0 for n in seen.values()), seen.total()
        shorter = chance(run[1:], side)
        return (seen[run[-1]] + kinds * shorter) / (total + kinds) if total else shorter

    assert got.keys() == runs.keys()
    for run, score in got.items():
        assert score == pytest.approx(math.log(chance(run, 0) / chance(run, 1)), abs=1e-5), run


def test_spelling_decides_held_out_urls(spark):
    """Sites that no rule names are judged by words that ruled URLs have in their paths."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    rows = [f"http://{word()}.{site}/{word()}/{kind}-{draw.randint(1, 999)}"
            for site, kind in [("org", "story"), ("com/de", "casino"), ("net", "story"), ("net", "casino")] * 150]
    rows.append("http://long.net/" + "story-" * 20_000)
    got = judge_urls(spark.createDataFrame([(i, u, None, None) for i, u in enumerate(rows)], SCHEMA), RULES)
    judged = [("casino" in r["url"]) == (r["verdict"] == "block") for r in got.where("rule is null").collect()]
    assert len(judged) == 301 and sum(judged) > 290


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
