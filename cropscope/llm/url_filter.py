"""Filter urls by rules, and by a character language model where no rule fits.

Urls that a rule allows and urls that a rule blocks train one Markov model each,
over characters and contexts of up to three characters. A context's estimate leans
on that of its shorter context the more, the fewer times it was seen
(Witten-Bell smoothing). A url is judged by the mean log-likelihood difference per
character against a threshold, calibrated so that the trained urls of both kinds
are told apart best.

Characters are folded to 40 symbols first, so the model has at most 40 to the 4th
rows whatever the number of urls; that bound makes it safe to broadcast. Every url
of the table counts. A null url or one without ``://`` has an empty host and path
and is judged by the model alone; an empty url gets the verdict of a neutral score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.work import new_folder, written

ORDER = 3
_KEPT_SYMBOLS = "abcdefghijklmnopqrstuvwxyz./-_?=&%#:0"
SYMBOLS = len(_KEPT_SYMBOLS) + 3  # with any other character, the start and the end
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null.

    A rule is ("allow" or "block", host and path). It fits its host and all
    subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _folded(url: Column) -> Column:
    """The url in 40 symbols: lower case, every digit as 0, any other character as ~; ^ before and $ after."""
    text = F.translate(url, _UPPER + "123456789", _LOWER + "0" * 9)
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(text, r"(?s)[^a-z./\-_?=&%#:0]", "~"), F.lit("$"))


def _grams(folded: Column) -> Column:
    """Each character with the ``ORDER`` characters before it."""
    return F.transform(F.sequence(F.lit(1), F.length(folded) - ORDER), lambda k: F.substring(folded, k, ORDER + 1))


def _smoothed(counts: DataFrame) -> DataFrame:
    """Probability of every gram's last character, as ``allowed`` and ``blocked``, from its counts in both models."""
    levels = None
    for order in range(ORDER + 1):
        seen = counts.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("g")) \
            .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        seen = seen.withColumn("c", F.substring("g", 1, order))
        totals = seen.groupBy("c").agg(*(f(name, kind) for name in ("allowed", "blocked") for f, kind in (
            (lambda n, k: F.sum(n).alias(f"{n}_{k}"), "total"), (lambda n, k: F.count_if(F.col(n) > 0).alias(f"{n}_{k}"), "kinds"))))
        level = seen.join(totals, "c")
        if levels is not None:
            level = level.withColumn("s", F.substring("g", 2, order)).join(levels, "s")
        columns = []
        for name in ("allowed", "blocked"):
            shorter = F.lit(1 / SYMBOLS) if levels is None else F.col(f"{name}_shorter")
            weight = F.greatest(F.col(f"{name}_kinds"), F.lit(1))
            columns.append(((F.col(name) + weight * shorter) / (F.col(f"{name}_total") + weight)).alias(f"{name}_shorter"))
        levels = level.select(F.col("g").alias("s"), *columns)
    return levels.select(F.col("s").alias("gram"), F.col("allowed_shorter").alias("allowed"), F.col("blocked_shorter").alias("blocked"))


def train(urls: DataFrame) -> DataFrame:
    """The log-likelihood difference ``gain`` of every character in context.

    ``urls`` holds ``url`` and ``verdict`` (allow, block or null for unjudged urls,
    whose contexts get a value without being counted).
    """
    grams = urls.where("url is not null").select("verdict", F.explode(_grams(_folded(F.col("url")))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count_if(F.col("verdict") == "allow").alias("allowed"),
                                       F.count_if(F.col("verdict") == "block").alias("blocked"))
    work = new_folder(urls.sparkSession, "url-model")
    smoothed = _smoothed(written(counts, f"{work}/counts"))
    return written(smoothed.select("gram", (F.log("allowed") - F.log("blocked")).alias("gain")), f"{work}/gains")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """The mean gain per character of each distinct ``url``; higher means more like allowed urls."""
    grams = urls.where("url is not null").groupBy("url").agg(F.first("verdict").alias("verdict")) \
        .select("url", "verdict", F.explode(_grams(_folded(F.col("url")))).alias("gram"))
    return grams.join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("gain").alias("score"), F.first("verdict").alias("known"))


def calibrate(scored: DataFrame) -> float:
    """The threshold with the fewest mean errors over the allowed and the blocked urls, to 0.01."""
    bins = scored.where("known is not null").groupBy(F.floor(F.col("score") * 100).alias("bin")) \
        .agg(F.count_if(F.col("known") == "allow").alias("a"), F.count_if(F.col("known") == "block").alias("b"))
    # A gain lies within the logarithm of the smallest probability, so there are a few thousand bins at most.
    rows = sorted(bins.collect())
    allowed, blocked = sum(r.a for r in rows) or 1, sum(r.b for r in rows) or 1
    best, threshold, lost, passed = 1.0, 0.0, 0, blocked
    for k, row in enumerate(rows):
        error = lost / allowed + passed / blocked
        if error < best:
            # The middle of the gap between the bins on both sides.
            below = rows[k - 1].bin + 1 if k else row.bin
            best, threshold = error, (below + row.bin) / 200
        lost, passed = lost + row.a, passed - row.b
    return threshold


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add the struct ``url_verdict`` to every row: host, path, rule, score and verdict (allow or block)."""
    host, path = host_of(pages[url_col]), path_of(pages[url_col])
    rule = longest_rule(host, path, rules)
    urls = pages.select(pages[url_col].alias("url"), rule["verdict"].alias("verdict"))
    scored = written(score(urls, train(urls)), new_folder(pages.sparkSession, "url-scores"))
    threshold = calibrate(scored)
    values = scored.select(F.col("url").alias("_scored_url"), F.col("score").alias("_url_score"))
    mean = F.coalesce(F.col("_url_score"), F.lit(0.0))
    verdict = F.struct(host.alias("host"), path.alias("path"), rule["rule"].alias("rule"), mean.alias("score"),
                       F.coalesce(rule["verdict"], F.when(mean >= threshold, "allow").otherwise("block")).alias("verdict"))
    return pages.join(values, pages[url_col] == F.col("_scored_url"), "left").withColumn("url_verdict", verdict) \
        .drop("_scored_url", "_url_score")
