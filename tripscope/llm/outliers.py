"""Quality rules: multivariate outliers among text statistics, per language and source.

Every text is described by a few ratios (word length, symbols, capitals, marks and
repetition). For the documents of one language and source, the minimum covariance
determinant estimate finds the mean and the covariance of the most compact majority,
which outliers cannot pull towards themselves. A document far from it by
Mahalanobis distance is rejected.

Each language and source has an estimate of its own. What few documents leave open is
filled in from the language, and for rare languages from all documents, with a weight that
falls smoothly as the group grows; so no verdict hangs on a group passing some size.

All of it runs on aggregates: a concentration step bins the documents of a group by
their distance, sums counts and moments per bin, and reads the moments of the closest
``SHARE`` of the group off the running sums. The features are whole numbers, so the sums,
and with them the verdicts, do not depend on the order of the rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored

SPACES = " \t\n\x0b\f\r"
#: The share of a group whose covariance determinant is minimized.
SHARE = 0.75
#: Concentration steps; each one lowers the determinant or leaves it as it is.
STEPS = 4
#: How many documents the language's covariance and mean count for in a group's estimate.
#: The mean's weight is small: it only matters where a document would be its own measure.
COVARIANCE_ROWS = 50
MEAN_ROWS = 2
#: The squared distance that one in 10,000 normal vectors of six features exceeds.
CUTOFF = 27.9
#: Feature units per natural unit, and the least standard deviation in natural units.
UNIT = 256
LEAST_DEVIATION = 0.2
#: What the covariance of the closest 75% of six-dimensional normal rows lacks.
CONSISTENCY = 1.36
FEATURES = ("f_length", "f_symbols", "f_capitals", "f_marks", "f_lines", "f_repeats")


def text_statistics(text: Column) -> dict[str, Column]:
    """Columns of counts, to be added to a table one after another in this order.

    A null text counts as one without words.
    """
    plain = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(plain, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda x: x), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    window = F.transform(
        "_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    return {
        "_words": words,
        "_lines": lines,
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(plain, F.lit("[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(plain, F.lit("\\p{Lu}")).cast("long"),
        "n_marks": F.regexp_count(plain, F.lit("[!-@\\[-`{-~]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.col("n_words") < 3, F.array().cast("array<long>")).otherwise(
            F.slice(window, F.lit(1), F.greatest(F.lit(0), F.size("_words") - 2))
        ),
        "n_repeat_words": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows"))
        ).otherwise(0).cast("long"),
    }


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Sorting the windows brings equal ones together; each repeated window then adds
    three words, less those that it shares with the next repeated one.
    """
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.transform(
        F.array(placed),
        lambda p: F.sort_array(
            F.filter(
                F.transform(
                    p,
                    lambda x, j: F.when(
                        F.coalesce(F.get(p, j - 1)["w"] == x["w"], F.lit(False))
                        | F.coalesce(F.get(p, j + 1)["w"] == x["w"], F.lit(False)),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        ),
    )
    return F.aggregate(
        F.flatten(repeated),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts of ``text_statistics``; same-named columns are replaced."""
    for name, column in text_statistics(F.col(text_column)).items():
        docs = docs.withColumn(name, column)
    return docs.drop("_words", "_lines", "_windows")


def _features() -> list[Column]:
    """The transformed statistics as whole numbers of 1/UNIT."""
    words = F.greatest(F.lit(1), F.col("n_words"))
    chars = F.greatest(F.lit(1), F.col("word_chars"))

    def spread(part: Column, whole: Column) -> Column:
        # The arcsine of the root evens out the variance of a share.
        return 4 * F.asin(F.sqrt(F.least(F.lit(1.0), part / whole)))

    values = [
        2 * F.log(chars / words),
        spread(F.col("n_symbols"), chars),
        spread(F.col("n_capitals"), chars),
        spread(F.col("n_marks"), chars),
        # Added lines and words keep one repeated line of a short text from standing out.
        4 * F.col("n_dup_lines") / (F.col("n_lines") + 5),
        4 * F.col("n_repeat_words") / (words + 50),
    ]
    return [F.round(v * UNIT).cast("long").alias(name) for v, name in zip(values, FEATURES, strict=True)]


WIDTH = len(FEATURES)
PAIRS = list(combinations_with_replacement(range(WIDTH), 2))
#: Columns of an estimate: means, variances of the uncorrelated parts, and their weights.
ESTIMATE = [f"m{i}" for i in range(WIDTH)] + [f"v{i}" for i in range(WIDTH)] + [f"u{i}_{j}" for i, j in PAIRS]


def _estimate(rows: DataFrame, distance: Column, share: float) -> DataFrame:
    """Mean and covariance of each stratum's closest rows, ready for distances.

    ``distance`` bins the rows; the bins are filled in order until they hold
    ``share`` of the stratum.
    """
    sums = [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}_{j}") for i, j in PAIRS]
    names = ["n"] + [f"s{i}" for i in range(len(FEATURES))] + [f"s{i}_{j}" for i, j in PAIRS]
    bins = rows.groupBy("stratum", "language", distance.alias("bin")).agg(F.count("*").alias("n"), *sums, *products)
    by_bin = Window.partitionBy("stratum", "language").orderBy("bin")
    running = bins.select(
        "stratum", "language", "bin", *[F.sum(F.col(c).cast("decimal(38,0)")).over(by_bin).alias(c) for c in names],
        F.sum("n").over(Window.partitionBy("stratum", "language")).alias("all"),
    )
    filled = running.where(F.col("n") >= F.col("all") * share).groupBy("stratum", "language").agg(
        F.min_by(F.struct(*names), "bin").alias("m")
    )
    # Scatter about the stratum's own mean, in whole numbers like the sums.
    scatter = [
        F.expr(f"cast(round(cast(m.s{i}_{j} as double) - cast(m.s{i} as double) * cast(m.s{j} as double) / cast(m.n as double))"
               f" as decimal(38,0)) as s{i}_{j}")
        for i, j in PAIRS
    ]
    own = filled.select("stratum", "language", *[F.col(f"m.{c}").alias(c) for c in names[: 1 + WIDTH]], *scatter)
    return _whitened(_steadied(stored(own, "closest-rows"), names))


def _steadied(own: DataFrame, names: list[str]) -> DataFrame:
    """Means ``m{i}`` and covariances ``v{i}_{j}`` of strata, steadied by their language's.

    A language's covariance is that within its strata, so sources of different style
    don't widen it. It is steadied in turn by that within all strata.
    """

    def total(table: DataFrame, prefix: str, *keys: str) -> DataFrame:
        return table.groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in names]).select(
            *keys, *[F.col(c).cast("double").alias(f"{prefix}{c}") for c in names]
        )

    levels = own.select("stratum", "language", *[F.col(c).cast("double").alias(c) for c in names])
    levels = levels.join(total(own, "l", "language"), "language").crossJoin(F.broadcast(total(own, "a")))

    def toward(rows: int, part: str) -> str:
        language = f"((l{part} + {rows} * a{part} / an) / (ln + {rows}))"
        return f"({part} + {rows} * {language}) / (n + {rows})"

    ridge = (LEAST_DEVIATION * UNIT) ** 2
    mean = [f"{toward(MEAN_ROWS, f's{i}')} as m{i}" for i in range(WIDTH)]
    spread = [f"{toward(COVARIANCE_ROWS, f's{i}_{j}')} + {ridge if i == j else 0.0} as v{i}_{j}" for i, j in PAIRS]
    return levels.selectExpr("stratum", *mean, *spread)


def _whitened(table: DataFrame) -> DataFrame:
    """Turn each covariance v into what distances need: ``v{j}`` and ``u{i}_{j}``.

    Elimination splits the covariance into variances v{j} of parts that don't
    correlate; part j of a vector x is the sum of u{i}_{j} * x{i} over i up to j.
    """
    for i in range(1, WIDTH):
        less = {
            (a, b): " - ".join([f"v{a}_{b}", *(f"v{k}_{a} * v{k}_{b} / v{k}_{k}" for k in range(a))])
            for a, b in PAIRS
            if a == i
        }
        table = table.withColumns({f"v{a}_{b}": F.expr(x) for (a, b), x in less.items()})
    for j in range(WIDTH):
        parts = {}
        for i in range(j):
            terms = [f"v{k}_{j} / v{k}_{k} * u{i}_{k}" for k in range(i, j)]
            parts[f"u{i}_{j}"] = F.expr(f"-({' + '.join(terms)})")
        table = table.withColumns({**parts, f"u{j}_{j}": F.lit(1.0), f"v{j}": F.col(f"v{j}_{j}")})
    return table.select("stratum", *ESTIMATE)


def _squared_distance() -> Column:
    """The squared Mahalanobis distance of a row joined to its group's estimate."""
    apart = [f"({f} - m{i})" for i, f in enumerate(FEATURES)]
    parts = [" + ".join(f"u{i}_{j} * {apart[i]}" for i in range(j + 1)) for j in range(WIDTH)]
    return F.expr(" + ".join(f"pow({part}, 2) / v{j}" for j, part in enumerate(parts)))


def _bin(squared: Column) -> Column:
    return F.floor(32 * F.log1p(squared)).cast("int")


def _with_features(table: DataFrame) -> DataFrame:
    groups = [F.to_json(F.struct(*c)).alias(name) for name, c in (("stratum", ("lang", "source")), ("language", ("lang",)))]
    return table.select("*", *_features(), *groups)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The centre and covariance of each language and source, from stored rows with features."""
    medians = rows.groupBy("stratum").agg(
        *[F.percentile(f, 0.5).cast("double").alias(f"m{i}") for i, f in enumerate(FEATURES)]
    )
    start = [F.lit(float(UNIT**2)).alias(f"v{i}") for i in range(WIDTH)]
    start += [F.lit(float(i == j)).alias(f"u{i}_{j}") for i, j in PAIRS]
    estimate = stored(medians.select("*", *start), "robust-estimate")
    for _ in range(STEPS):
        near = rows.join(estimate, "stratum")
        estimate = stored(_estimate(near, _bin(_squared_distance()), SHARE), "robust-estimate")
    return estimate


def multivariate_outliers(table: DataFrame) -> DataFrame:
    """``table`` with the squared ``distance`` of each row from its group's majority.

    ``table`` has ``lang``, ``source`` and the counts of ``text_statistics``. Null
    languages and sources are groups like others.
    """
    rows = stored(_with_features(table), "text-statistics")
    return rows.join(robust_estimates(rows), "stratum").select(*table.columns, (_squared_distance() / CONSISTENCY).alias("distance"))


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged_documents(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``text``, ``lang`` and ``source``. A document fails the base rules with
    under 50 words, or if over half of its words lie in three-word windows that it
    repeats. Such documents, null and empty texts among them, are rejected and stay out
    of the estimates. Others are kept up to a squared distance of ``cutoff``.
    """
    table = stored(with_statistics(docs).drop("text").withColumn("base_failed", _base_failed()), "document-statistics")
    judged = multivariate_outliers(table.where(~F.col("base_failed")))
    failed = table.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    both = judged.unionByName(failed)
    return both.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def kept_documents(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` that ``judged_documents`` keeps, unchanged.

    The statistics are taken once for the estimates and again for the verdicts, which costs
    less than storing or shuffling the texts to join them with their verdicts.
    """
    carried = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("document"))
    table = with_statistics(carried).withColumn("base_failed", _base_failed())
    counts = stored(table.drop("text", "document"), "document-statistics")
    rows = stored(_with_features(counts.where(~F.col("base_failed"))), "text-statistics")
    judged = _with_features(table).join(robust_estimates(rows), "stratum")
    # One expression over both sides of the join, so that the statistics aren't taken once more to filter early.
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(_squared_distance() / CONSISTENCY <= cutoff)
    return judged.where(kept).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged_documents(docs).select("doc_id", *counts, "base_failed", "kept", "distance")
