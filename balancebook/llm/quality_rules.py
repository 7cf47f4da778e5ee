"""Quality rules on text statistics, and rejection of multivariate outliers.

Fixed rules drop texts that are very short or mostly repeat themselves. The rest
are judged against their own kind: for each language and source a minimum
covariance determinant estimate gives the centre and spread of the statistics of
ordinary documents, and a document too far from it, by Mahalanobis distance, is
rejected. The estimate starts from medians and is refined by concentration steps,
each of which refits it to the half of the documents nearest to it, so that it holds
until half of a group is junk. Documents of a source with too few for an estimate are
judged by that of their language or, if the language has too few, of all documents.

All of it is column expressions and aggregates; per-group parameters are one
small row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
NEAREST_SHARE = 0.5
# The nearest half of normally distributed rows of four statistics has 1 / 2.11 of their covariance.
WHOLE_SPREAD = 2.11
LEAST_DOCS = 20  # five for each statistic
STEPS = 3
BROADCAST_GROUPS = 100_000  # rows of five numbers for each statistic at most
MAX_DISTANCE = 36.0

# Transformed statistics and the least standard deviation each is taken to have, so that a
# statistic that hardly varies in a group does not turn small differences into outliers.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("log1p(100 * n_symbols / n_words)", 0.5),
    "repeated_lines": ("log1p(100 * n_dup_lines / n_words)", 0.5),
    "capitals": ("log1p(100 * n_capitals / n_words)", 0.4),
}


def bound(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of WINDOW_WORDS words that the text has more than once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = lambda h: F.when(F.size(h) >= WINDOW_WORDS, F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS)).otherwise(F.array().cast("array<int>"))
    windows = bound(hashes, lambda h: F.transform(starts(h), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW_WORDS)))))

    def covered(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        twice = bound(placed, lambda s: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: same(s, i, i - 1) | same(s, i, i + 1)), lambda i: F.get(s, i)["at"],
        ))
        # A window adds the words that the repeated window before it has not reached.
        return F.aggregate(
            F.array_sort(twice), F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda a, at: F.struct((a["words"] + F.least(at - a["last"], F.lit(WINDOW_WORDS))).alias("words"), at.alias("last")),
            lambda a: a["words"],
        )

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, a hash of the text and the whole text's statistics; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"), text.alias("text"),
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return split.select(
        "doc_id", "lang", "source", "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )


def _distance(centre: list[Column], lower: dict[tuple[int, int], Column], values: list[Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = value - centre[i]
        for j in range(i):
            rest = rest - lower[i, j] * solved[j]
        solved.append(rest / lower[i, i])
    total = F.lit(0.0)
    for s in solved:
        total = total + s * s
    return total


def _fitted(nearest: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group's covariance, one row per group."""
    names, least = [*STATISTICS], [s for _, s in STATISTICS.values()]
    sums = [F.avg(x).alias(f"m_{x}") for x in names]
    sums += [F.covar_pop(x, y).alias(f"c_{i}_{j}") for i, x in enumerate(names) for j, y in enumerate(names) if j <= i]
    fit = nearest.groupBy("_group").agg(*sums)
    for i in range(len(names)):
        for j in range(i + 1):
            rest = WHOLE_SPREAD * F.col(f"c_{i}_{j}") + (least[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            fit = fit.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return saved(fit.select("_group", *(c for c in fit.columns if c[:2] in ("m_", "l_"))), "statistics-fit")


def _measured(rows: DataFrame, fit: DataFrame) -> DataFrame:
    names = [*STATISTICS]
    lower = {(i, j): F.col(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)}
    distance = _distance([F.col(f"m_{x}") for x in names], lower, [F.col(x) for x in names])
    return rows.join(fit, "_group", "left").withColumn("distance", distance).drop(*(c for c in fit.columns if c != "_group"))


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, text_hash, the text statistics, base_failed, distance and kept for every row of ``docs``.

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT % of them
    in repeated windows. Others are kept if their squared distance is at most
    MAX_DISTANCE; a null language or source counts as one of its own. An empty
    table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"_{c}")
    rows = saved(text_statistics(docs).select("*", failed.alias("base_failed"), key("lang"), key("source")), "text-statistics")
    rows = rows.withColumns({x: F.when(~F.col("base_failed"), F.expr(s)) for x, (s, _) in STATISTICS.items()})
    source, language, everyone = F.array("_lang", "_source"), F.array("_lang"), F.array().cast("array<string>")
    usual = rows.where(~F.col("base_failed")).select(F.explode(F.array(source, language, everyone)).alias("_group"), *STATISTICS)
    enough = saved(usual.groupBy("_group").count().where((F.col("count") >= LEAST_DOCS) | (F.size("_group") == 0)).select("_group"), "fitted-groups")
    # One row per language and source: sent to all tasks while they are few, so that no group's rows meet in one task.
    few = enough.count() <= BROADCAST_GROUPS
    sent = lambda groups: F.broadcast(groups) if few else groups
    usual = usual.join(sent(enough), "_group", "left_semi")
    for name, group in (("_by_source", source), ("_by_language", language)):
        rows = rows.join(sent(enough.withColumnRenamed("_group", name)), group == F.col(name), "left")
    rows = rows.withColumn("_group", F.coalesce("_by_source", "_by_language", everyone)).drop("_by_source", "_by_language")

    # Start: distance from the medians, each statistic by itself in units of its least deviation or quartile range.
    starts = saved(usual.groupBy("_group").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{x}") for x in STATISTICS)), "statistics-quartiles")
    scaled = F.lit(0.0)
    for x, (_, least) in STATISTICS.items():
        q = F.col(f"q_{x}")
        scaled = scaled + F.pow((F.col(x) - q[1]) / F.greatest(F.lit(least), (q[2] - q[0]) / 1.349), F.lit(2))
    near = usual.join(sent(starts), "_group").withColumn("distance", scaled)
    for _ in range(STEPS):
        limits = saved(near.groupBy("_group").agg(F.percentile_approx("distance", NEAREST_SHARE, 1000).alias("limit")), "distance-limits")
        fit = sent(_fitted(near.join(sent(limits), "_group").where("distance <= limit")))
        near = _measured(usual, fit)
    return (
        _measured(rows, fit)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))
        .drop("_lang", "_source", "_group", *STATISTICS)
    )


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, as they are."""
    rejected = judged(docs).where(~F.col("kept")).select("doc_id", "text_hash").distinct().alias("rejected")
    # Columns are named by their table, as ``docs`` may have any.
    same = (F.xxhash64("docs.text") == F.col("rejected.text_hash")) & F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    return docs.alias("docs").join(rejected, same, "left_anti")
