"""Acceptance of URLs by fixed rules and, for the others, by two language models.

A rule is a host and the start of a path, such as ``example.org/en/``; it holds
for the host and all its subdomains, and the longest one that fits decides.

URLs that no rule fits are judged by how they are spelled. Two smoothed Markov
models of variable order give each character its probability after the ones
before it: one learns from the URLs that the rules accept, one from those they
block. The longer a context was seen, the more it counts; what it leaves open
comes from the next shorter one (Witten and Bell, 1991). A URL's score is the
mean logarithm of the two models' ratio per character. The score from which on
a URL is accepted is set on a share of the ruled URLs that no model learned from.

All counts are tables. Each distinct run of characters is scored once, from its
own end outwards, so that a join's key has at most one row for each character
of the alphabet on either side. The runs that every URL has are spread over
several keys when the scores are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginesense.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands before the first character of a URL.
START = "\t"
# One ruled URL in so many sets the score to accept from.
HELD_OUT = 8
# A key that many rows share is spread over so many.
SPREAD = 8
# Scores are added as whole numbers of this size, so that their order doesn't matter.
UNIT = 1 / (1 << 20)
# Scores to accept from are tried at this distance.
STEP = 1 / 64


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path; both are empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits, or NULL."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + start))
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _runs(url: Column, order: int) -> Column:
    """For each character of a URL, the character with the ``order`` before it."""
    return F.regexp_extract_all(F.concat(F.lit(START * order), url), F.lit(f"(?s)(?=(.{{{order + 1}}}))"), F.lit(1))


def run_scores(runs: DataFrame, order: int) -> DataFrame:
    """Score of the last character of each run after the others.

    ``runs`` has distinct runs of ``order`` + 1 characters, and how often the
    accepted (``good``) and the blocked URLs (``bad``) hold them.
    """
    scored = None
    for k in range(order + 1):
        # The runs' last k + 1 characters, and what follows their first k.
        level = runs.groupBy(F.right("run", F.lit(k + 1)).alias("run")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        after = level.groupBy(F.left("run", F.lit(k)).alias("before")).agg(
            *[x for c in ("good", "bad") for x in (F.sum(c).alias(f"all_{c}"), F.count_if(F.col(c) > 0).alias(f"kinds_{c}"))],
            F.count("*").alias("kinds"))
        level = level.withColumn("before", F.left("run", F.lit(k))).join(after, "before")
        if scored is None:
            level = level.withColumns({f"p_{c}": 1 / F.col("kinds") for c in ("good", "bad")})
        else:
            level = level.withColumn("shorter", F.right("run", F.lit(k))).join(
                scored.withColumnRenamed("run", "shorter"), "shorter")
        scored = level.select("run", *[
            F.when(F.col(f"all_{c}") == 0, F.col(f"p_{c}")).otherwise(
                (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}")))
            .alias(f"p_{c}") for c in ("good", "bad")])
    return scored.select("run", F.round((F.ln("p_good") - F.ln("p_bad")) / UNIT).cast("long").alias("score"))


def _least_score(scored: DataFrame) -> float:
    """The score from which on most held-out URLs are judged as ruled, with equal weight to both kinds."""
    bins = scored.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    # Logarithms of probabilities are small numbers, so there are few bins.
    bins = sorted(bins.collect())
    good, bad = sum(b["good"] for b in bins), sum(b["bad"] for b in bins)
    if not good or not bad:
        return 0.0
    best, below_good, below_bad, lowest = (-1.0, 0.0, 0.0), 0, 0, -float("inf")
    for b in bins:
        # Between two bins, every score parts them alike; the one next to 0 is taken.
        least = STEP * min(max(0, lowest), b["bin"])
        best = max(best, ((good - below_good) / good + below_bad / bad, -abs(least), least))
        below_good, below_bad, lowest = below_good + b["good"], below_bad + b["bad"], b["bin"] + 1
    return best[2]


def _copies() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", order: int = 4) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits, ``score`` and ``verdict`` to all columns.

    ``rules`` gives ``allow`` or ``block`` for each of a short list of rules.
    ``verdict`` is the rule's, or the models' where ``rule`` is NULL; ``score``
    is then the mean logarithm per character of how much likelier the URL is
    among the accepted ones, else NULL. Copies of a URL teach the models once.
    A NULL or empty URL is allowed, as nothing speaks against it. Without
    ruled URLs of both kinds, a score of 0 is enough. Input columns with the
    names of the new ones are replaced. A URL may be of any length.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    new = ("host", "path", "rule", "score", "verdict")
    host, path = split_url(F.col(url_col))
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in new]).alias("row"),
        F.translate(F.coalesce(url_col, F.lit("")), UPPER, LOWER).alias("url"), host.alias("host"), path.alias("path")) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = scratch.save(
        rows.where("url <> ''").groupBy("url").agg(F.min(by_rule).alias("ruled"))
        .select(F.xxhash64("url").alias("id"), "url", (F.col("ruled") == "allow").alias("accepted"),
                (F.pmod(F.xxhash64("url", F.lit(1)), F.lit(HELD_OUT)) == 0).alias("held")))
    taught = lambda kind: F.count_if(F.coalesce(kind & ~F.col("held"), F.lit(False)))
    runs = scratch.save(
        urls.select(F.explode(_runs(F.col("url"), order)).alias("run"), "accepted", "held").groupBy("run")
        .agg(taught(F.col("accepted")).alias("good"), taught(~F.col("accepted")).alias("bad")))
    by_run = run_scores(runs, order).withColumn("copy", _copies())
    scored = scratch.save(
        urls.where("accepted is null or held")
        .select("id", "accepted", F.pmod("id", F.lit(SPREAD)).cast("int").alias("copy"),
                F.explode(_runs(F.col("url"), order)).alias("run"))
        .hint("merge").join(by_run, ["run", "copy"])
        .groupBy("id", "accepted").agg((F.avg("score") * UNIT).alias("score")))
    least = _least_score(scored.where("accepted is not null"))
    open_ = scored.where("accepted is null").select(F.col("id").alias("scored_id"), "score", _copies().alias("part"))
    rows = rows.withColumns({"id": F.when(F.col("rule").isNull(), F.xxhash64("url")),
                             "copy": F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int")})
    verdict = F.coalesce(by_rule, F.when(F.col("score") < least, "block").otherwise("allow"))
    return (rows.hint("merge").join(open_, (F.col("id") == F.col("scored_id")) & (F.col("copy") == F.col("part")), "left")
            .select("row.*", "host", "path", "rule", "score", verdict.alias("verdict")))
