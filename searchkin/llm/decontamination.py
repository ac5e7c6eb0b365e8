"""Find test passages in training documents, some words exchanged or not.

A spaced seed looks at five of eight successive words and ignores the rest. Its
hashes of the test passages are joined with those of every document. Around each
hit, the passage is laid over the document word by word: a stretch of 13 words in
which at most two differ is an overlap. Any such stretch holds an intact seed, so
the search misses none. The whole search is one scan of the documents.

Words are runs of letters and digits, in lower case. A passage of 8 to 12 words is
one stretch in which one word may differ. It has two more seeds, so that one stays
intact whichever word that is. A shorter passage is found where all its words stand
in a row. Short passages take further scans, made only if the test has any. Null
texts hold nothing. Repeated passages and documents are reported each. Empty tables
give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.llm.corpus import read_benchmark, read_documents
from searchkin.session import cut_lineage

#: The words that a seed looks at, counted from its first.
SEED = (0, 1, 4, 6, 7)
#: Seeds for short passages. Of any eight words, each is ignored by one of these or by ``SEED``.
SHORT_SEEDS = ((2, 3, 5, 6, 7), (0, 1, 2, 3, 5))
STRETCH = 13
EXCHANGED = 2
#: Most seeds of test passages that are sent to every task, about 100 MB. More are joined by a shuffle.
SENT = 2_000_000


def _words(text: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, seed: tuple[int, ...]) -> Column:
    """The seed hash at each word where a whole seed fits."""
    last = F.size(words) - seed[-1] - 1
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in seed])))


def _hits(words: DataFrame, items: DataFrame, seed: tuple[int, ...]) -> DataFrame:
    """Documents and passages that agree in a seed, and where it stands in both: ``at, item_at``."""
    items = cut_lineage(items.select("item_id", "item", F.posexplode(_seeds(F.col("item"), seed)).alias("item_at", "seed")))
    if items.count() <= SENT:
        items = F.broadcast(items)
    return words.select("doc_id", "words", F.posexplode(_seeds(F.col("words"), seed)).alias("at", "seed")).join(items, "seed")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and test passage that overlap: ``doc_id, item_id, n_words, n_equal, item_words``.

    ``n_words`` counts the passage's words that fall inside the document at the best
    alignment, ``n_equal`` those that agree.
    """
    items = benchmark.select("item_id", _words("text").alias("item"))
    words = docs.select("doc_id", _words("text").alias("words"))
    n_words = F.size("item")
    short = sorted(r.n for r in items.select(n_words.alias("n")).filter((F.col("n") > 0) & (F.col("n") < STRETCH)).distinct().collect())
    hits = _hits(words, items, SEED)
    if short and short[-1] > SEED[-1]:
        for seed in SHORT_SEEDS:
            hits = hits.union(_hits(words, items.filter(n_words.between(SEED[-1] + 1, STRETCH - 1)), seed))
    # 1 where the passage's word stands in the document at this alignment, from the first that can.
    shift = F.col("at") - F.col("item_at")
    begin = F.greatest(F.lit(0), -shift)
    end = F.least(F.size("item"), F.size("words") - shift) - 1
    equal = F.transform(F.sequence(begin, end), lambda j: F.when(F.get("words", j + shift) == F.get("item", j), 1).otherwise(0))
    hits = hits.select("doc_id", "item_id", F.size("item").alias("item_words"), equal.alias("equal"))
    hits = hits.withColumn("stretch", F.least(F.lit(STRETCH), "item_words"))
    last = F.size("equal") - F.col("stretch")
    enough = F.col("stretch") - F.floor(F.col("stretch") * EXCHANGED / STRETCH)
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    found = F.when(last >= 0, F.exists(F.sequence(F.lit(0), last), lambda i: total(F.slice("equal", i + 1, F.col("stretch"))) >= enough))
    hits = hits.filter(found).select("doc_id", "item_id", F.struct(total(F.col("equal")).alias("n_equal"), F.size("equal").alias("n_words"), "item_words").alias("best"))
    for n in short:
        if n <= SEED[-1]:
            whole = F.struct(F.lit(n).alias("n_equal"), F.lit(n).alias("n_words"), F.lit(n).alias("item_words"))
            hits = hits.union(_hits(words, items.filter(n_words == n), tuple(range(n))).select("doc_id", "item_id", whole.alias("best")))
    best = hits.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "item_id", "best.n_words", "best.n_equal", "best.item_words")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no test passage, all columns as they are."""
    found = cut_lineage(overlaps(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark passage, with the passage."""
    return overlaps(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
