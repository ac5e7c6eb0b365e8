"""Learn readable quality rules from text statistics and apply them as one expression.

Sequential covering writes an ordered list of rules. Each rule is a conjunction of
thresholds on statistics: it grows condition by condition on two thirds of the
labelled texts, is pruned on the other third, and covers texts that the next rule no
longer sees. The list becomes a Spark conditional expression. Every count is an
aggregation over all labelled texts; only thresholds and counts reach the driver.

A text fails at once with fewer than 20 words or with over 30 % of its words in
repeated 8-word windows. Null texts hold no words. Labels that are null are ignored,
and without labels of both kinds there are no rules. Repeated documents are judged
each, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_documents, read_labels
from searchkin.session import cut_lineage

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
STEPS = 24
MOST_RULES = 8
MOST_CONDITIONS = 3
#: A rule must be right this often on texts that it was not grown on.
PRECISION = 0.9
_SPACES = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What rules may look at, as shares of words or characters.
STATISTICS = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "stops_a_word": "n_stops / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


def _without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of words, signs and repetitions of each whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", "[ \\x09-\\x0D]+"), lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: _without(x, _SPACES) != ""))
    count = lambda signs: (F.length("text") - F.length(_without(F.col("text"), signs))).cast("long")
    rows = rows.select(
        "doc_id", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), _SPACES)).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), count("!?.,;:").alias("n_stops"), count(_UPPER).alias("n_capitals"), count("0123456789").alias("n_digits"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("words", i + 1, WINDOW)))).otherwise(F.array().cast("array<long>"))
    rows = rows.withColumn("windows", windows).drop("words")
    # Only texts with a repeated window are sorted; equal windows are then neighbours.
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)).drop("windows")
    same = lambda x, k: F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False))
    twice = F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    rows = rows.withColumn("places", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("ordered")
    covered = F.transform("places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long")
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("places")


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold``, or below it."""

    statistic: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def _steps_reached(thresholds: dict[str, list[float]]) -> Column:
    """Per statistic, how many of its thresholds a text reaches."""
    reached = lambda name, steps: F.size(F.filter(F.array(*[F.lit(float(x)) for x in steps]), lambda t: F.expr(STATISTICS[name]) >= t))
    return F.array(*[reached(name, steps) if steps else F.lit(0) for name, steps in thresholds.items()])


def _candidates(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[tuple[Condition, int, int]]:
    """Every possible condition with the bad and good texts that satisfy it, by one count over ``steps``."""
    counts = rows.select("bad", F.posexplode("steps").alias("k", "step")).groupBy("k", "step").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    out = []
    for k, (name, steps) in enumerate(thresholds.items()):
        mine = [r for r in counts if r.k == k]
        for i, threshold in enumerate(steps):
            for above in (True, False):
                side = [r for r in mine if (r.step > i) == above]
                out.append((Condition(name, threshold, above), sum(r.bad for r in side), sum(r.good for r in side)))
    return out


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that recognise bad texts; ``labelled`` has the statistics, ``doc_id`` and ``bad``."""
    names = list(STATISTICS)
    shares = [k / STEPS for k in range(1, STEPS)]
    steps = labelled.filter("bad").agg(*[F.percentile_approx(F.expr(STATISTICS[n]), shares, 1000).alias(n) for n in names]).first()
    thresholds = {n: sorted(set(steps[n] or [])) for n in names}
    if not any(thresholds.values()):
        return []
    rows = labelled.withColumn("steps", _steps_reached(thresholds))
    rows = cut_lineage(rows.withColumn("growing", F.crc32(F.concat(F.lit("grow"), F.col("doc_id").cast("string"))) % 3 < 2))
    rules: list[Rule] = []
    for _ in range(MOST_RULES):
        growing, rule = rows.filter("growing"), ()
        totals = growing.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
        bad, good = totals.bad, totals.good
        while bad and good and len(rule) < MOST_CONDITIONS:
            before = math.log2(bad / (bad + good))
            gain = lambda x: x[1] * (math.log2(x[1] / (x[1] + x[2])) - before) if x[1] else 0.0
            best = max(_candidates(growing.filter(_holds(rule)), thresholds), key=gain)
            if gain(best) <= 0:
                break
            rule, bad, good = (*rule, best[0]), best[1], best[2]
        if not rule:
            break
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = [f(_holds(h)) for h in heads for f in (lambda x: F.count_if(x & F.col("bad")), lambda x: F.count_if(x & ~F.col("bad")))]
        n = rows.filter("not growing").agg(F.array(*sums).alias("n")).first().n
        worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(n[::2], n[1::2])]
        k = max(range(len(heads)), key=lambda i: (worth[i], -i))
        if (worth[k] + 1) / 2 < PRECISION:
            break
        rules.append(heads[k])
        rows = rows.filter(~_holds(heads[k]))
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The list as one expression: the number of the first rule that a text meets, or null."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_holds(rule), k).otherwise(out)
    return out


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of all documents, ``base_failed``, the ``rule`` that each meets, and ``kept``."""
    rows = cut_lineage(text_statistics(docs))
    marks = labels.filter("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(cut_lineage(rows.join(marks, "doc_id")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("rule", rules_column(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their statistics and whether the learned rules keep them."""
    out = judge_documents(read_documents(spark, data_dir), read_labels(spark, data_dir))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
