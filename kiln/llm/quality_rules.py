"""Rule-based document filter: plain counts first, then a likelihood ratio.

A document passes the plain rules when it has enough words and does not repeat
itself.  The ratio then asks whether its word n-grams look more like trusted
text or like the raw collection: every unigram and bigram is hashed to a bucket,
each bucket has a log ratio of its smoothed share in trusted text to its share in
all text, and a document's score is the mean log ratio over its n-grams.  Documents
whose score is below the threshold go.

Everything runs as DataFrame expressions.  The n-grams of all documents are counted,
trusted or not.  The number of buckets grows like a vocabulary, with the square root of
the collection's length, so the weights stay one row that every executor can hold.

Null, empty and blank texts have no words: their counts are 0, their score is
null and they fail the word-count rule.  Repeated rows are judged alike, each on
its own.  Whole texts count, however long.  An empty table gives an empty result.  Without trusted documents all weights are about 0, and only the plain
rules reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.text import SPACES, free_name, scratch_table, table, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = -0.025
PRIOR_SHARE = 0.1
SYMBOLS = r"[#*$%&|<>]"
# Trusted texts are found by a join.  A Bloom filter of their ids keeps most others out of its shuffle, at every size.
FILTER_TEXTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1000TB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}


def _pairs(a: str) -> str:
    """SQL for the hashes of neighbouring elements of the array ``a``."""
    return f"zip_with(slice({a}, 1, greatest(size({a}) - 1, 0)), slice({a}, 2, size({a})), (x, y) -> xxhash64(x, y))"


def _hashed(df: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, and hashes of the unigrams (``u``) and bigrams (``b``) of the word array ``w``."""
    unigrams = df.select(*keep, F.expr("transform(w, x -> xxhash64(x))").alias("u"))
    return unigrams.select(*keep, "u", F.expr(_pairs("u")).alias("b"))


def bucket_count(docs: DataFrame) -> int:
    """A power of two near the square root of the number of characters in ``docs``."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 << chars.bit_length() // 2


def _gram_counts(docs: DataFrame, buckets: int, name: str) -> DataFrame:
    """``bucket`` and, as ``name``, how many n-grams of the texts fall into it."""
    grams = _hashed(docs.select(words(F.col("text")).alias("w"))).select(F.explode(F.concat("u", "b")).alias("x"))
    return grams.groupBy(F.expr(f"CAST(x & {buckets - 1} AS INT)").alias("bucket")).agg(F.count(F.lit(1)).alias(name))


def fit_weights(docs: DataFrame, trusted_ids: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row ``weights array<double>``: log ratio of trusted to raw share per bucket.

    ``docs`` has ``doc_id`` and ``text``; ``trusted_ids`` has ``doc_id`` and may be of any size.
    ``buckets`` is a power of two, by default :func:`bucket_count`.  Trusted counts start from
    ``PRIOR_SHARE`` of their total, spread as in all text, so that a collection and the same
    collection many times over get the same ratios.
    """
    spark = docs.sparkSession
    buckets = buckets or bucket_count(docs)
    trusted = _gram_counts(docs.select("doc_id", "text").join(trusted_ids.select("doc_id"), "doc_id", "left_semi"), buckets, "trusted")
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    row = every.join(_gram_counts(docs, buckets, "raw"), "bucket", "left").join(trusted, "bucket", "left").na.fill(0).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias("c"),
        F.sum("raw").alias("n_raw"),
        F.sum("trusted").alias("n_trusted"),
    )
    ratio = (
        f"transform(c, x -> ln((x.trusted * (n_raw + {buckets}D) / (x.raw + 1D) / n_trusted + {PRIOR_SHARE}D) / {1 + PRIOR_SHARE}D))"
    )
    weights = F.when(F.col("n_trusted") > 0, F.expr(ratio)).otherwise(F.array_repeat(F.lit(0.0), buckets))
    return scratch_table(spark, row.select(weights.alias("weights")), "quality_weights", FILTER_TEXTS)


def measure(docs: DataFrame, weights: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of counts and the score, and that column's name.

    The struct has ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long)
    and ``score`` (double).  Repeated words are those covered by a trigram that occurs
    more than once.  Only texts with such a trigram are looked at closely: sorting keys
    that hold a trigram's hash in the upper bits and its position in the lower ones
    makes equal trigrams neighbours.
    """
    name = free_name(docs, "measures")
    text = F.coalesce(F.col("d.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    split = row.select("d", words(F.col("d.text")).alias("w"), lines.alias("lines"))
    counted = split.select(
        "w",
        "d",
        F.struct(
            F.size("w").cast("long").alias("n_words"),
            F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        ).alias("c"),
    )
    model = F.broadcast(weights.select("weights", F.lit(1).alias("one")))
    hashed = _hashed(counted, "d", "c").withColumn("one", F.lit(1)).join(model, "one")
    total = "aggregate(concat(u, b), 0D, (a, x) -> a + weights[x & (size(weights) - 1)])"
    scored = hashed.select(
        "d", "c", F.expr(f"IF(size(u) = 0, NULL, {total} / (size(u) + size(b)))").alias("score"), F.expr(_pairs("b")).alias("t")
    )
    low = scored.select(
        "*", F.expr("IF(size(array_distinct(t)) = size(t), NULL, CAST(pow(2, ceil(log2(size(t)))) AS BIGINT) - 1)").alias("low")
    )
    keyed = low.select("*", F.expr("IF(low IS NULL, NULL, sort_array(transform(t, (x, i) -> (x & ~low) | i)))").alias("k"))
    same = (
        "zip_with(slice(k, 1, size(k) - 1), slice(k, 2, size(k)), (x, y) -> IF((x ^ y) <= low AND (x ^ y) >= 0"
        " AND t[x & low] = t[y & low], array(x & low, y & low), CAST(array() AS ARRAY<BIGINT>)))"
    )
    spots = keyed.select("d", "c", "score", F.expr(f"IF(low IS NULL, NULL, array_sort(array_distinct(flatten({same}))))").alias("p"))
    covered = "aggregate(transform(p, (x, i) -> IF(i = 0, 3, least(3, x - p[greatest(i - 1, 0)]))), 0L, (a, x) -> a + x)"
    return spots.select(
        "d.*", F.struct("c.*", F.coalesce(F.expr(covered), F.lit(0)).alias("n_repeat_words"), "score").alias(name)
    ), name


def rule_failed(measures: str) -> Column:
    """True when the plain rules reject a document with these measures."""
    n, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def passes(measures: str, threshold: float = THRESHOLD) -> Column:
    """True when a measured document passes the plain rules and the likelihood ratio."""
    return ~rule_failed(measures) & (F.col(f"{measures}.score") >= threshold)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of all documents graded as good."""
    return table(spark, data_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")


def filter_documents(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Passing rows are unpacked from an array, as the optimizer would copy the measures into a plain
    filter's condition and work them out again for each mention.
    """
    measured, m = measure(docs, fit_weights(docs, trusted_ids))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return measured.select(F.explode(F.when(passes(m, threshold), F.array(row))).alias("row")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    measured, m = measure(docs, fit_weights(docs, trusted_documents(spark, data_dir)))
    return measured.select(
        "doc_id",
        *[f"{m}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        rule_failed(m).alias("base_failed"),
        F.coalesce(passes(m), F.lit(False)).alias("kept"),
        f"{m}.score",
    )
