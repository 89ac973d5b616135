"""Mix sources to target weights by systematic sampling.

Every source gets a target share of all words. A document is expected
``target / source size`` times in the mix. These expected copies are summed up
along each source, one random offset is added, and a document is emitted once
for every whole number that the running sum crosses at it. Documents are ordered
by size, so every range of sizes is sampled evenly and the words taken come
close to the target. In a source of few documents they could still miss it by much,
so the offset is drawn from those that don't. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.frames import bucket_starts, numbered, salts_for, saved, word_count

#: Parts of one copy. Running sums are whole numbers of parts, so they are exact.
_PARTS = 100_000_000
#: Offsets that bring a source this near to its target are equally good.
_NEAR = 0.005
MIX_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, source: str, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words of each source from one row ``(source, source_size)`` per source.

    Sources in code point order, NULL last, get the weights in turn. Targets add
    up to the size of all sources, but none exceeds ``max_repeats`` times its
    source; what such a limit frees goes to the others by weight.

    With sources sorted by limit / weight, the level (words per unit of weight)
    left after the first k are held at their limit rises while k grows to the
    sources that really are at their limit, and falls after. So the level is
    the largest of these values.
    """
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weighed = (sizes.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
               .withColumn("__limit", F.col("source_size") * F.lit(float(max_repeats))))
    every = Window.partitionBy()
    before = (Window.orderBy(F.col("__limit") / F.col("__weight"), F.col(source).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    weight_left = F.sum("__weight").over(every) - F.coalesce(F.sum("__weight").over(before), F.lit(0))
    return (weighed.withColumn("__level", left / weight_left)
            .withColumn("__level", F.max("__level").over(every))
            .withColumn("target", F.least("__limit", F.col("__level") * F.col("__weight")))
            .drop("__weight", "__limit", "__level"))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 20) -> DataFrame:
    """Every row of ``docs`` with the number of times it enters the mix.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source in
    the mix), ``copies`` and ``taken`` (``copies * size``); input columns of these
    names are replaced. NULL and empty texts have size 0 and take nothing from
    any target. NULL is a source of its own. Equal rows are separate documents.
    The same rows and seed give the same mix.
    """
    # NULL is a source too, and joins need a key that is never NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.drop(*MIX_COLUMNS).withColumns({"size": word_count(F.col(text)), "__key": key})
    salts = salts_for(docs.count())
    # Buckets in the order of size: a class of similar sizes, then a share of it.
    size_class = F.floor(F.log2(F.col("size") + 1) * 4)
    share = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(salts))
    # A bucket that can't be NULL needs no filter, for which the words of every text would be counted again.
    rows = rows.withColumn("__bucket", F.coalesce(size_class * salts + share, F.lit(0).cast("long")))
    # Everything up to the mix itself needs sizes only, so the words of the texts are counted for them once.
    sized = saved(rows.select("__key", F.col(source).alias("source"), F.col(doc_id).alias("__id"), "size", "__bucket"), "document-sizes")
    counts = saved(sized.groupBy("__key", "__bucket").agg(F.first("source").alias("source"), F.count("*").alias("__rows"), F.sum("size").alias("__size")), "source-sizes")
    sizes = counts.groupBy("__key").agg(F.first("source").alias("source"), F.sum("__size").alias("source_size"))
    targets = source_targets(sizes, "source", weights, max_repeats)
    parts = F.coalesce(F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) * _PARTS), F.lit(0)).cast("long")
    starts = (bucket_starts(counts, ["__key"], "__bucket", "__rows").drop("source", "__rows", "__size")
              .join(targets.drop("source").withColumn("__parts", parts), "__key"))

    def order(own_id: str) -> list[Column]:
        return [F.col("size"), F.xxhash64(F.col(own_id), F.lit(seed + 1)), F.col(own_id)]

    placed = numbered(sized.drop("source"), ["__key"], "__bucket", order("__id"), starts, "__place")
    starts = starts.join(saved(_near_offsets(placed, salts, seed), "mix-offsets"), "__key")
    return (numbered(rows, ["__key"], "__bucket", order(doc_id), starts, "__place")
            .withColumn("copies", _crossings(F.col("__offset")))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("__key", "__bucket", "__place", "__parts", "__offset"))


def _crossings(offset: Column) -> Column:
    """Whole numbers that the running sum crosses at a row: how often it enters the mix."""
    before = offset + F.col("__place") * F.col("__parts")
    return F.call_function("div", before + F.col("__parts"), F.lit(_PARTS)) - F.call_function("div", before, F.lit(_PARTS))


def _near_offsets(placed: DataFrame, stretches: int, seed: int) -> DataFrame:
    """``(__key, __offset)``: a random offset of those that bring each source near its target, or else the nearest.

    While the offset grows, the words taken change only where a copy passes from one row to
    the one before. So a running sum of these changes tells what every possible offset takes.
    Offsets are cut into equal stretches, as a source may hold most rows.
    """

    def change(offset: Column, words: Column) -> Column:
        return F.struct(offset.alias("__offset"), words.alias("change"))

    def passes(place: Column) -> Column:
        return _PARTS - F.pmod(place * F.col("__parts"), F.lit(_PARTS))

    none, size = F.lit(0).cast("long"), F.col("size")
    changes = F.array(change(none, _crossings(none) * size), change(passes(F.col("__place")), -size), change(passes(F.col("__place") + 1), size))
    moved = placed.select("__key", "target", F.inline(changes)).where(F.col("__offset") < _PARTS)
    stretch = F.call_function("div", F.col("__offset") * stretches, F.lit(_PARTS)).alias("__stretch")
    moved = saved(moved.groupBy("__key", stretch, "__offset").agg(F.first("target").alias("target"), F.sum("change").alias("change")), "mix-changes")
    before = bucket_starts(moved.groupBy("__key", "__stretch").agg(F.sum("change").alias("__change")), ["__key"], "__stretch", "__change").drop("__change")
    up_to = Window.partitionBy("__key", "__stretch").orderBy("__offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = moved.withColumn("taken", F.sum("change").over(up_to)).join(before, ["__key", "__stretch"]).withColumn("taken", F.col("taken") + F.col("__start"))
    miss = F.greatest(F.abs(F.col("taken") - F.col("target")), F.col("target") * _NEAR)
    best = F.min(F.struct(miss.alias("miss"), F.xxhash64("__key", "__offset", F.lit(seed + 2)).alias("draw"), "__offset"))
    return taken.groupBy("__key").agg(best.alias("best")).select("__key", "best.__offset")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` says, with its columns unchanged."""
    columns = docs.columns
    own = {name: settings.pop(name, name) for name in ("doc_id", "source", "text")}
    named = docs.withColumnsRenamed({c: f"__c{i}" for i, c in enumerate(columns)})
    plan = plan_mix(named, **{k: f"__c{columns.index(c)}" for k, c in own.items()}, **settings)
    return (plan.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*(F.col(f"__c{i}").alias(c) for i, c in enumerate(columns))))
