"""Quality rules: fixed limits, and robust outliers among the text statistics of each language and source.

The outlier test estimates the centre and covariance of transformed statistics by their minimum covariance
determinant: starting from the documents nearest the medians, each step takes the mean and covariance of the
chosen documents, then chooses those with the smallest Mahalanobis distances, which never raises the determinant.
Documents far from the centre by that measure are rejected. So what is usual in one source doesn't count against
its documents, and the outliers themselves, up to a quarter of a group, don't shift the measure. A group's estimate
is drawn towards that of its language, the more the fewer documents it has.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import BLANKS, named, stored, words

#: Share of each group's documents that carries the estimate.
CORE = 0.75
STEPS = 4
#: Number of documents from which a group's own estimate outweighs that of its language.
EVEN_GROUP = 200
#: A standard deviation that every statistic has at least, so that one which hardly varies rejects nothing by itself.
LEAST_DEVIATION = 0.03
#: Squared Mahalanobis distance from which a document is rejected.
FARTHEST = 45.0

FEATURES = ("symbols", "capitals", "word_length", "marks")


def statistics(text: Column) -> Column:
    """A struct of counts over a whole text; all 0 for a missing text.

    n_words, word_chars (code points in words), n_symbols (of # * $ % & | < >), n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words in a run of three that occurs twice or more), n_capitals, n_marks (! and ?).
    """
    text = F.coalesce(text, F.lit(""))

    def repeated(w: Column) -> Column:
        """Number of words that lie in a repeated run of three."""
        runs = F.when(
            F.size(w) >= 3,
            F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))),
        ).otherwise(F.array().cast("array<long>"))
        none = F.array().cast("array<int>")

        def again(own: Column) -> Column:
            return F.array_distinct(named(F.sort_array(own), lambda s: F.filter(s, lambda x, j: x == F.get(s, j + 1))))

        def among_few(own: Column, repeats: Column) -> Column:
            return F.array_compact(F.transform(own, lambda x, i: F.when(F.array_contains(repeats, x), i)))

        def by_sorting(own: Column) -> Column:
            placed = F.sort_array(F.transform(own, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
            equal = named(placed, lambda s: F.filter(s, lambda x, j: (x["run"] == F.get(s, j - 1)["run"]) | (x["run"] == F.get(s, j + 1)["run"])))
            return F.sort_array(F.transform(equal, lambda x: x["at"]))

        def starts(own: Column) -> Column:
            """Where repeated runs start; sorting places along with the runs is left to texts with many of them."""
            found = named(again(own), lambda repeats: F.when(F.size(repeats) <= 16, among_few(own, repeats)).otherwise(by_sorting(own)))
            return F.when(F.size(F.array_distinct(own)) == F.size(own), none).otherwise(found)

        def covered(at: Column) -> Column:
            own = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
            return F.aggregate(own, F.lit(0), lambda total, n: total + n)

        return named(named(runs, starts), covered)

    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return F.struct(
        F.size(words(text)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        named(with_word, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        named(F.transform(words(text), lambda w: F.xxhash64(w)), repeated).cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[!?]").alias("n_marks"),
    )


def _features() -> list[Column]:
    """Four of the statistics as shares, transformed so that their spread depends little on a text's length or on their level."""

    def share(n: str, of: str) -> Column:
        return F.sqrt((F.col(n) + 0.25) / (F.col(of) + 10))

    return [
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
        F.log((F.col("word_chars") + 5) / (F.col("n_words") + 1)), share("n_marks", "word_chars"),
    ]


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of features x0.. from means m0.., by the Cholesky factor l00, l10, l11, .. of the covariance.

    Each step of the forward substitution is named, so that no expression repeats an earlier one.
    """

    def solve(i: int, done: Column) -> Column:
        known = sum((F.col(f"l{i}{k}") * F.get(done, F.lit(k)) for k in range(i)), F.lit(0.0))
        return F.concat(done, F.array((F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"l{i}{i}")))

    solved = F.array().cast("array<double>")
    for i in range(p):
        solved = named(solved, partial(solve, i))
    return F.aggregate(solved, F.lit(0.0), lambda total, z: total + z * z)


def _estimate(core: DataFrame, p: int) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's chosen rows, drawn towards those of its language."""
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    table = core.groupBy("group", "language").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs],
    )

    def over_all(value: Column) -> Column:
        return F.sum(value * F.col("n")) / F.sum("n")

    whole = table.groupBy("language").agg(
        *[over_all(F.col(f"m{i}")).alias(f"wm{i}") for i in range(p)],
        *[over_all(F.col(f"c{i}{j}") + F.col(f"m{i}") * F.col(f"m{j}")).alias(f"wc{i}{j}") for i, j in pairs],
    ).withColumns({f"wc{i}{j}": F.col(f"wc{i}{j}") - F.col(f"wm{i}") * F.col(f"wm{j}") for i, j in pairs})
    own = F.col("n") / (F.col("n") + EVEN_GROUP)
    names = [f"m{i}" for i in range(p)] + [f"c{i}{j}" for i, j in pairs]
    table = table.join(whole, "language").withColumns({x: own * F.col(x) + (1 - own) * F.col(f"w{x}") for x in names})
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_DEVIATION**2) if i == j else rest / F.col(f"l{j}{j}")
        table = table.withColumn(f"l{i}{j}", entry)
    return table.select("group", *[f"m{i}" for i in range(p)], *[f"l{i}{j}" for i, j in pairs])


def judge(spark: SparkSession, docs: DataFrame, carried: str | None = None) -> DataFrame:
    """The statistics of every document (doc_id, text, lang, source; other columns are ignored) and whether it is kept.

    Returns doc_id, the counts of `statistics`, base_failed (fewer than 50 words, or more than half of them in repeated
    runs), distance and kept. Documents without a language or source form groups of their own; repeated rows are judged
    each, and so are rows without a doc_id. No documents give no rows.

    The column named by `carried` is handed on. It is stored beside the statistics, so whoever needs whole documents
    with their verdicts gets them without a join that would move every text.
    """
    p = len(FEATURES)
    own = ["doc_id", "lang", "source", *([carried] if carried else [])]
    counted = docs.select(*own, statistics(F.col("text")).alias("s")).select(*own, "s.*")
    features = {f"x{i}": x for i, x in enumerate(_features())}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(spark, counted.withColumn("base_failed", failed).withColumns(features), "text-statistics")

    rows = rows.withColumns({"group": F.xxhash64(F.struct("lang", "source")), "language": F.xxhash64("lang")})
    sound = rows.filter(~F.col("base_failed"))

    def nearest(measured: DataFrame) -> DataFrame:
        limits = measured.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        return measured.join(stored(spark, limits, "distance-limits"), "group").filter("d <= limit")

    # Tables of one row per group are written first: with their size known, Spark needn't bring each group's documents together.
    medians = stored(spark, sound.groupBy("group").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(p)]), "medians")
    start = sound.join(medians, "group").withColumn("d", sum((F.pow(F.col(f"x{i}") - F.col(f"m{i}"), 2) for i in range(p)), F.lit(0.0)))
    estimate = stored(spark, _estimate(nearest(start.drop(*[f"m{i}" for i in range(p)])), p), "covariances")
    for _ in range(STEPS):
        estimate = stored(spark, _estimate(nearest(sound.join(estimate, "group").withColumn("d", _distance(p)).select(sound["*"], "d")), p), "covariances")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
    near = F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return rows.join(estimate, "group", "left").withColumn("distance", _distance(p)).select(
        "doc_id", *counts, "base_failed", "distance", (~F.col("base_failed") & near).alias("kept"), *own[3:]
    )
