"""Mix sources to target weights by repeating and sampling whole documents.

Word totals per source give every source a repetition rate: its target over its
size. A document is emitted floor(rate) times, plus once more with a probability
equal to the fraction. That draw is a seeded hash of the document, so reruns, retries and
other cluster sizes emit the same copies.

Documents differ much in length, so with few of them one set of draws can miss the target by
far. Every source therefore tries ``SEEDS`` seeds, all summed up in one pass, and takes the one
that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, same, stored, word_count

#: Two to the 53rd: as many hash values as a double tells apart between 0 and 1.
DRAWS = 1 << 53
#: Seeds that each source chooses from.
SEEDS = 32


def source_targets(sizes: DataFrame, most: float) -> DataFrame:
    """Share the total ``source_size`` among sources by their ``weight``.

    No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight, until none is above. With the sources in the order in which
    they reach that limit, the first ones are full and the rest share what is
    left, so running sums find the split at once. The table has one row per source.
    """
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(left / weights <= limit / F.col("weight"), left / weights)
    shared = sizes.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))
    return shared.select("source", "weight", "source_size", target.alias("target"))


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*map(F.lit, weights))
    return sources.withColumn("weight", F.get(given, F.pmod(place, F.lit(len(weights)))).cast("double"))


def draw(seed: Column, key: Column) -> Column:
    """A repeatable number from 0 to below 1 for each seed and key."""
    return F.pmod(F.xxhash64(seed, key), F.lit(DRAWS)) / F.lit(float(DRAWS))


def nearest_seeds(sizes: DataFrame, targets: DataFrame, first_seed: int = 1) -> DataFrame:
    """``targets`` with the ``seed`` whose drawn copies come nearest to each source's target.

    ``sizes`` has ``source``, ``size`` and ``key`` of every document; ``targets`` has one row
    per source with its ``rate``. Of seeds that come equally near, the first is taken.
    """
    seeds = range(first_seed, first_seed + SEEDS)
    fraction = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(draw(F.lit(s), F.col("key")) < fraction, F.col("size")).otherwise(0)).alias(f"d{s}") for s in seeds]
    rates = targets.select(F.col("source").alias("s"), "rate")
    sums = sizes.join(rates, same(F.col("source"), F.col("s"))).groupBy("s").agg(*drawn)
    wanted = F.col("source_size") * fraction
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"d{s}") - wanted), F.lit(s).alias("seed")) for s in seeds]))
    return targets.join(sums, same(F.col("source"), F.col("s"))).select(*targets.columns, nearest["seed"].alias("seed"))


def planned_copies(
    docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, ``target`` and ``copies`` to emit.

    ``weights`` has ``source`` and a positive ``weight``; without it the sources
    weigh 1, 2, 3 in turn. Sources missing there get no copies. A null source is a
    source of its own. Null and wordless texts have size 0 and are emitted at their
    source's rate; a source without any words isn't emitted. Rows without an id are
    told apart by their text. Existing columns with the new names are replaced.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    id_, text, source = (F.col(names[docs.columns.index(c)]) for c in (id_column, text_column, source_column))
    key = F.xxhash64(id_, text)
    sized = docs.toDF(*names).withColumn("size", word_count(text))
    sizes = stored(sized.select(source.alias("source"), "size", key.alias("key")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        totals = cycling_weights(totals)
    else:
        given = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
        totals = totals.join(given, same(F.col("source"), F.col("s"))).drop("s")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    targets = stored(source_targets(totals, most).withColumn("rate", rate), "source-targets")
    targets = stored(nearest_seeds(sizes, targets, seed), "source-seeds")
    extra = draw(F.col("seed"), key) < F.col("rate") - F.floor("rate")
    new = {
        "size": F.col("size"), "source_size": F.coalesce("source_size", F.lit(0)),
        "target": F.coalesce("target", F.lit(0.0)),
        "copies": F.coalesce(F.floor("rate") + extra.cast("long"), F.lit(0)).cast("int"),
    }
    return (
        sized.join(targets, same(source, F.col("source")), "left")
        .select(
            *[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True) if c not in new],
            *[column.alias(c) for c, column in new.items()],
        )
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 1) -> DataFrame:
    """``docs`` as the mix has them: each row as often as ``planned_copies`` says."""
    copies = "copies of the row"
    renamed = docs.toDF(*[f"{c} " for c in docs.columns])
    planned = planned_copies(
        renamed, weights, most, seed, id_column="doc_id ", text_column="text ", source_column="source "
    ).withColumnRenamed("copies", copies)
    repeated = planned.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies))))
    return repeated.select(*renamed.columns).toDF(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each: sources weigh 1, 2, 3 in turn, at
    most three times their own size."""
    planned = planned_copies(read_documents(spark, folder))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
