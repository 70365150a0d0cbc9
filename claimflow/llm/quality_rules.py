"""Rules on document statistics: fixed limits, then robust multivariate outliers.

For each language and source, the minimum-covariance-determinant estimate is the mean and covariance of
the ``CORE`` share of documents that lie closest together. It is found from two starts by concentration
steps: keep the closest share, estimate anew. Documents far from it by Mahalanobis distance
are rejected. Groups too small for a covariance of their own keep their own centre and take their
language's covariance. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS, MAX_REPEATED = 20, 30
CORE, STEPS = 0.75, 2
#: Groups of fewer documents take the covariance of their language.
SMALLEST = 20
VECTOR = ("length", "word_length", "symbols", "lines")
#: Least standard deviations: most documents have no symbols or repeated lines at all.
FLOORS = (0.3, 0.1, 0.1, 0.5)
#: The median of the squared distance for four normal values, and the share of them that may be rejected.
MEDIAN, RARE = 3.357, 1e-4


def bound(value: Column, use: Callable[..., Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(found: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(found, k)["h"] == F.get(found, other)["h"], F.lit(False))
        places = F.transform(found, lambda x, k: F.when(same(k, k - 1) | same(k, k + 1), x["k"]))
        return bound(F.sort_array(F.filter(places, lambda p: p.isNotNull())), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(ordered, repeats))

    windows = bound(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda k: F.xxhash64(F.slice(w, k, WINDOW))))
    return F.when(F.size(words) >= WINDOW, bound(windows, count)).otherwise(0).cast("long")


def base_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of whole texts, and whether the fixed limits fail."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    joined = F.translate(text, BLANKS, "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""), lambda line: F.xxhash64(line))
    columns = {
        "n_words": bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again"))),
        "word_chars": F.length(joined).cast("long"),
        "n_symbols": (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }
    group = F.to_json(F.struct(F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source")))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), group.alias("grp"), *(c.alias(name) for name, c in columns.items()))
    found = found.select("doc_id", "grp", F.col("n_words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("n_words.again").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def estimates(rows: DataFrame) -> DataFrame:
    """Mean, Cholesky factor of the covariance and its log-determinant, for each group."""
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)]
    spreads = [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in range(len(VECTOR)) for j in range(i + 1)]
    found = rows.groupBy("grp").agg(*means, *spreads)
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            # The floor goes onto the diagonal, which keeps the matrix positive.
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    size = sum((F.log(f"l{i}{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return found.withColumn("log_size", size).drop(*(f"c{i}{j}" for i in range(len(VECTOR)) for j in range(i + 1)))


def distances(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimate."""
    joined = rows.join(found, "grp")
    for i, x in enumerate(VECTOR):
        solved = F.col(x) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y{i}", solved / F.col(f"l{i}{i}"))
    return joined.select(*rows.columns, sum((F.col(f"y{i}") ** 2 for i in range(len(VECTOR))), F.lit(0.0)).alias("distance"))


def concentrated(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The estimate after some steps on the closest share of each group."""
    for _ in range(STEPS):
        far = distances(rows, found)
        limits = far.groupBy("grp").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        found = stored(estimates(far.join(limits, "grp").where("distance <= limit")), "estimates")
    return found


def cutoff(n: Column) -> Column:
    """The squared distance that a ``RARE`` share of normal rows exceeds, if the closest share of n rows
    gave the estimate: 23.5 for many rows, and more for few, whose covariance is uncertain."""
    n = F.greatest(CORE * n, F.lit(len(VECTOR) + 2.0))
    half, x = (n - len(VECTOR)) / 2, F.lit(0.5)
    for _ in range(6):  # the F distribution's tail for four values, solved by repeated substitution
        x = F.pow(RARE / (1 + half * (1 - x)), 1 / half)
    return 2 * (n * n - 1) / (n * (n - len(VECTOR))) * half * (1 - x) / x


def centred(rows: DataFrame) -> DataFrame:
    """``rows`` around their group's medians, with ``grp`` as the group whose covariance judges them.

    Rows of large groups also stand in their language's group, with a false ``asked``, if a small
    group needs it.
    """
    # Lower and upper median: their mean is the centre of two rows, too.
    middles = [((F.percentile_approx(x, 0.5, 1000) - F.percentile_approx(-F.col(x), 0.5, 1000)) / 2).alias(f"mid_{x}") for x in VECTOR]
    language = F.concat(F.lit("language "), F.coalesce(F.get_json_object("grp", "$.lang"), F.lit("")))
    groups = stored(rows.groupBy("grp").agg(F.count("*").alias("n"), *middles).withColumn("language", language), "centres")
    needed = groups.groupBy("language").agg((F.min("n") < SMALLEST).alias("needed"))
    own, shared = (F.struct(F.col(x).alias("grp"), asked.alias("asked")) for x, asked in (("grp", F.lit(True)), ("language", F.col("n") < SMALLEST)))
    places = F.when(F.col("n") < SMALLEST, F.array(shared)).when(F.col("needed"), F.array(own, shared)).otherwise(F.array(own))
    groups = groups.join(needed, "language").withColumn("places", places).drop("language", "n", "needed")
    moved = [(F.col(x) - F.col(f"mid_{x}")).alias(x) for x in VECTOR]
    kept = [x for x in rows.columns if x not in ("grp", *VECTOR)]
    return rows.join(groups, "grp").select(F.explode("places").alias("place"), *kept, *moved).select("place.*", *kept, *VECTOR)


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    Null and empty texts have no words and fail. Null languages and sources are groups of their own.
    Repeated rows are judged each on its own. Columns other than doc_id, text, lang and source are
    ignored; an empty table gives an empty result.
    """
    base = stored(base_statistics(docs), "statistics")
    words = F.greatest("n_words", F.lit(1))
    vector = (F.log1p("n_words"), F.log1p(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), F.log1p("n_dup_lines"))
    passed = base.where("not base_failed")
    passed = passed.select("doc_id", "grp", *base.columns[2:], *(x.alias(name) for x, name in zip(vector, VECTOR)))
    rows = stored(centred(passed), "vectors")

    # One start is the whole group, the other its middle half by length.
    middle = rows.groupBy("grp").agg(F.percentile_approx("length", [0.25, 0.75], 1000).alias("q"))
    middle = rows.join(middle, "grp").where(F.col("length").between(F.col("q")[0], F.col("q")[1]))
    starts = [concentrated(rows, stored(estimates(start), "estimates")) for start in (rows, middle)]
    both = starts[0].union(starts[1])
    best = both.groupBy("grp").agg(F.min_by(F.struct(*both.columns[1:]), "log_size").alias("best")).select("grp", "best.*")

    far = stored(distances(rows, best), "distances")
    # The closest share spreads less than the group does; the median distance says by how much.
    scale = F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0))
    limits = far.groupBy("grp").agg((scale * cutoff(F.count("*"))).alias("limit"))
    verdict = far.where("asked").join(limits, "grp").withColumn("kept", F.col("distance") <= F.col("limit"))
    columns = ["doc_id", *base.columns[2:]]
    return verdict.select(*columns, "kept").union(base.where("base_failed").select(*columns, F.lit(False).alias("kept")))


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"))
