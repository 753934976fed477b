"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight. Sorted by
key within its source, documents are taken until the source's budget is used
(Efraimidis and Spirakis). A budget larger than the source takes complete epochs
first and draws only the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.runs import running_sum, written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, at most ``most`` times its size for each source.

    What exceeds a source's bound is shared again by weight among the others, until
    none is above its bound.
    """
    targets, open_ = [0.0] * len(sizes), [k for k, size in enumerate(sizes) if size > 0]
    while open_:
        left = total - sum(targets)
        weight = sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / weight >= most * sizes[k]]
        for k in full or open_:
            targets[k] = most * sizes[k] if full else left * weights[k] / weight
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def mix(docs: DataFrame, quality: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often to take each of ``docs`` (doc_id, source, size) for the mix.

    Sources in code point order, null last, get ``weights`` in turn, repeated as
    needed. Together they get ``share`` times the size of all documents, each at most
    ``most`` times its own. ``quality`` (doc_id, weight) raises or lowers a
    document's chance in a fractional draw; documents without a positive weight have
    weight 1.

    Returns the rows with ``source_size``, ``target``, ``copies`` and ``taken``
    (copies times size). Draws depend on ``seed`` and the document, so reruns agree.
    The last document of a draw is taken if at least half of it fits the budget. If it
    does not fit, the documents after it that are no longer than what is left fill the
    rest in the same way. One row for each source passes through the driver.
    """
    weight = quality.where(F.col("doc_id").isNotNull() & (F.col("weight") > 0)).groupBy("doc_id").agg(
        F.max("weight").alias("_weight"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
             .join(weight, "doc_id", "left")
             .withColumn("key", -F.log(uniform) / F.coalesce("_weight", F.lit(1.0))).drop("_weight"))
    # Ranges of the keys as they are, so neither a large source nor uneven weights fill one bucket.
    keyed = written(keyed.repartitionByRange("source", "key", "doc_id").withColumn("bucket", F.spark_partition_id()), "mixing")
    found = sorted(((r["source"], r["size"]) for r in keyed.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in found]
    targets = budgets(sizes, [weights[k % len(weights)] for k in range(len(found))], share * sum(sizes), most)
    sources = docs.sparkSession.createDataFrame(
        [(k, source, size, target) for k, ((source, size), target) in enumerate(zip(found, targets, strict=True))],
        "source_no int, _source string, source_size long, target double")
    rows = keyed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    order = ["key", "doc_id"]
    drawn = written(running_sum(rows, ["source_no"], "bucket", order, "size", "before").withColumn("epochs", epochs)
                    .withColumn("drawn", (rest > 0) & (F.col("before") + F.col("size") / 2 <= rest)), "mixing_draw")
    left = drawn.groupBy("source_no").agg(
        (F.first(rest) - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("left"))
    fits = ~F.col("drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("left"))
    filled = running_sum(drawn.join(left, "source_no").withColumn("fill", F.when(fits, F.col("size")).otherwise(0)),
                         ["source_no"], "bucket", order, "fill", "filled")
    more = F.col("drawn") | (F.col("fill") > 0) & (F.col("filled") + F.col("fill") / 2 <= F.col("left"))
    return (filled.withColumn("copies", (F.col("epochs") + more.cast("int")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
