"""Judge URLs by rules, and the rest by how accepted and rejected URLs are spelled.

Rules name a host and the start of a path. The URLs that they decide teach two character
models, one for each verdict. Each predicts a character from the four before it, and
leans on shorter contexts the less often it has met a longer one. A URL that no rule
fits gets the mean of log P(accepted) - log P(rejected) over its characters. A quarter
of the decided URLs is kept out of the counts. The threshold lies between the mean scores
of their two kinds, as many standard deviations from one as from the other.

URLs that are null or empty, and all open ones if either verdict has no example, are
allowed: nothing speaks against them. Repeated pages are judged alike; the models count
each distinct URL once. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_pages
from searchkin.session import cut_lineage

ORDER = 4
#: Stands before the first character of each URL.
START = "\x02"
#: Characters that a model expects without having met any.
ALPHABET = 256
#: Weights are added up as whole numbers of this size, so that sums don't depend on their order.
UNIT = 1e-6
#: Up to so many weights, about 60 bytes each, are sent to all tasks. More are joined by a shuffle.
MOST_SENT = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    site: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


RULES = (UrlRule("org/", True), UrlRule("example.org/es/", False), UrlRule("example.org/en/1", False), UrlRule("com/fr/", True), UrlRule("com/de/", False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a URL that is null or has no ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.lit(2**31 - 1))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """``site`` and ``allow`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<site:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Each character of a URL with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit(START * ORDER), url)
    return F.transform(F.sequence(F.lit(1), F.char_length(url)), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _smoothed(kind: str) -> Column:
    """Probability of a gram's last character, from the shortest context to the longest."""

    def longer(p: Column, level: Column) -> Column:
        seen, kinds = F.coalesce(level[f"{kind}_all"], F.lit(0)), F.coalesce(level[f"{kind}_kinds"], F.lit(0))
        return F.when(seen == 0, p).otherwise((F.coalesce(level[kind], F.lit(0)) + kinds * p) / (seen + kinds))

    return F.aggregate("levels", F.lit(1 / ALPHABET), longer)


def spelling_weights(urls: DataFrame) -> DataFrame:
    """``gram, weight`` for every gram of the distinct ``url``s: how much more likely accepted URLs have it.

    ``allow`` says which URLs count as accepted or rejected; null ones count for neither.
    """
    count = lambda x: F.count_if(F.coalesce(x, F.lit(False)))
    grams = urls.select("allow", F.explode(_grams(F.col("url"))).alias("gram")).groupBy("gram").agg(count(F.col("allow")).alias("good"), count(~F.col("allow")).alias("bad"))
    grams = cut_lineage(grams)
    suffixes = grams.select("gram", "good", "bad", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k"))
    suffixes = suffixes.withColumn("end", F.substring("gram", ORDER + 1 - F.col("k"), F.col("k") + 1))
    ends = suffixes.groupBy("k", "end").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    ends = ends.withColumn("before", F.substring("end", F.lit(1), F.col("k")))
    contexts = ends.groupBy("k", "before").agg(
        F.sum("good").alias("good_all"), F.sum("bad").alias("bad_all"), F.count_if(F.col("good") > 0).alias("good_kinds"), F.count_if(F.col("bad") > 0).alias("bad_kinds")
    )
    level = F.struct("k", "good", "good_all", "good_kinds", "bad", "bad_all", "bad_kinds")
    levels = suffixes.select("gram", "k", "end").join(ends.join(contexts, ["k", "before"]), ["k", "end"]).groupBy("gram").agg(F.sort_array(F.collect_list(level)).alias("levels"))
    return levels.select("gram", F.round((F.log(_smoothed("good")) - F.log(_smoothed("bad"))) / UNIT).cast("long").alias("weight"))


def spelling_scores(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """The mean weight of the grams of each distinct ``url``."""
    if weights.count() <= MOST_SENT:
        weights = F.broadcast(weights)
    grams = urls.select("url", F.explode(_grams(F.col("url"))).alias("gram"))
    return grams.join(weights, "gram").groupBy("url").agg((F.sum("weight") * UNIT / F.count("*")).alias("score"))


def fit_threshold(scores: DataFrame) -> float | None:
    """The score that parts accepted from rejected URLs, or None if either kind is missing."""
    sides = [f(F.when(x, F.col("score"))) for x in (F.col("allow"), ~F.col("allow")) for f in (F.mean, F.stddev_pop)]
    good, good_spread, bad, bad_spread = scores.agg(*(x.alias(f"s{i}") for i, x in enumerate(sides))).first()
    if good is None or bad is None:
        return None
    spread = good_spread + bad_spread
    return (good * bad_spread + bad * good_spread) / spread if spread else (good + bad) / 2


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id, url, host, path, rule, score, verdict`` of all pages; ``score`` is null where a rule decides."""
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    host, path = split_url(F.col("url"))
    pages = pages.withColumn("host", host).withColumn("path", path).withColumn("found", first_rule(F.col("host"), F.col("path"), rules))
    urls = cut_lineage(pages.filter("url <> ''").select("url", F.col("found.allow").alias("allow")).distinct())
    held_out = F.crc32("url") % 4 == 0
    weights = cut_lineage(spelling_weights(urls.withColumn("allow", F.when(~held_out, F.col("allow")))))
    scores = cut_lineage(spelling_scores(urls.filter(F.col("allow").isNull() | held_out), weights))
    threshold = fit_threshold(scores.join(urls.filter("allow is not null"), "url"))
    open_ones = scores.join(urls.filter("allow is null"), "url", "left_semi")
    rejected = F.lit(False) if threshold is None else F.coalesce(F.col("score") < threshold, F.lit(False))
    allowed = F.coalesce(F.col("found.allow"), ~rejected)
    return pages.join(open_ones, "url", "left").select("page_id", "url", "host", "path", F.col("found.site").alias("rule"), "score", F.when(allowed, "allow").otherwise("block").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, allowed or blocked by the rule for their site or by the spelling of their URL."""
    return judge_urls(read_pages(spark, data_dir)).select("page_id", "host", "path", "rule", "verdict", "score")
