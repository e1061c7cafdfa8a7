"""Dealing of rows to shards of nearly equal size, by ranges of a key.

Splitters are quantiles of a sample in which large rows are drawn more often.
Rows are partitioned by the ranges between them, overfull ranges are sampled and
split again, and the exact totals of the ranges say where each shard begins.  Only
DataFrame functions are used, and no task sorts more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubspark.llm.storage import stored

SHARDS = 16
#: Ranges per shard, at least, and the rows and size that a range should not exceed twice.
RANGES_PER_SHARD = 4
RANGE_ROWS, RANGE_SIZE = 2_000_000, 4_000_000_000
#: Rows drawn, on average, for each new range.
SAMPLES_PER_RANGE = 200
#: Largest part of a shard (1 / this) that equal first keys may add to it to stay together.
GROUP_PART = 100


def _range_of(key: Column, cuts: Column) -> Column:
    """How many of the sorted cuts are not above the key, by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in range(23, -1, -1)))
    return F.aggregate(
        steps, F.lit(0),
        lambda low, step: F.when(
            (low + step <= F.size(cuts)) & (F.get(cuts, low + step - 1) <= key), low + step
        ).otherwise(low),
    )


def _in_ranges(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """`keyed` with `part`, the number of its range."""
    ordered = cuts.agg(F.sort_array(F.collect_set("cut")).alias("cuts")).scalar()
    return keyed.select("*", ordered.alias("cuts")).withColumn("part", _range_of(F.col("key"), F.col("cuts"))).drop("cuts")


def _totals(ranged: DataFrame) -> DataFrame:
    return ranged.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
    )


def _new_cuts(ranged: DataFrame, overfull: DataFrame, turn: int) -> DataFrame:
    """Quantiles of a size-weighted sample of each overfull range, which is to become `pieces` ranges."""
    chance = F.col("size") * F.col("pieces") * SAMPLES_PER_RANGE / F.col("bytes")
    drawn = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
    sample = ranged.join(F.broadcast(overfull), "part").where(drawn < chance).withColumn("weight", F.greatest(F.lit(1.0), chance))
    inside = Window.partitionBy("part").orderBy("key")
    below, whole = F.sum("weight").over(inside), F.sum("weight").over(Window.partitionBy("part"))
    piece = F.ceil(below * F.col("pieces") / whole)
    return (
        sample.where("key > low").withColumn("piece", piece)
        .groupBy("part", "piece").agg(F.min("key").alias("cut")).where("piece > 1").select("cut")
    )


def range_cuts(keyed: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The cuts between ranges that are small enough to sort, and the totals of the ranges.

    `keyed` has the columns key and size.  Starts with one range for all rows.
    """
    cuts, turn, known = keyed.select(F.col("key").alias("cut")).limit(0), 0, -1
    aim = None
    while True:
        ranged = _in_ranges(keyed, cuts)
        totals = stored(_totals(ranged), "ranges")
        if aim is None:
            size = totals.agg(F.sum("bytes")).first()[0] or 0
            aim = max(1, min(RANGE_SIZE, size // (shards * RANGES_PER_SHARD)))
        pieces = F.ceil(F.greatest(F.col("bytes") / aim, F.col("rows") / RANGE_ROWS))
        overfull = totals.where("low < high").withColumn("pieces", pieces).where("pieces > 2")
        n_cuts = cuts.count()
        if n_cuts == known or overfull.isEmpty():
            return cuts, totals
        cuts = stored(cuts.union(_new_cuts(ranged, overfull.drop("rows", "high"), turn)).distinct(), "cuts")
        turn, known = turn + 1, n_cuts


def shard_rows(rows: DataFrame, size: str, key: list[str], shards: int = SHARDS) -> DataFrame:
    """`rows` with `shard` (from 0) and `slot` (the place in the shard, gapless from 0).

    The sizes of the shards differ by about one row, or by a hundredth of a shard:
    rows that agree in the first key column stay together where that adds no more,
    and are spread over several shards otherwise.  `key` should tell rows apart; those
    with equal keys are placed in any order, each once.  Nulls in the key come first,
    a null size counts as 0.  With fewer rows than shards some shards stay empty.
    Columns named shard or slot are replaced.  `rows` is read several times, so it
    should be stored.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in {"shard", "slot"}))
    amount = F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0))
    keyed = rows.select(F.struct(*(F.col(f"`{c}`").alias(f"k{n}") for n, c in enumerate(key))).alias("key"), amount.alias("size"), row.alias("row"))
    cuts, totals = range_cuts(keyed.select("key", "size"), shards)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    whole = F.greatest(totals.agg(F.sum("bytes")).scalar(), F.lit(1))

    inside = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("part", "key.k0")
    middle = F.when(
        F.sum("size").over(group) * GROUP_PART * shards <= whole, F.min("start").over(group) + F.sum("size").over(group) / 2
    ).otherwise(F.col("start") + F.col("size") / 2)
    placed = stored(
        _in_ranges(keyed, cuts).join(F.broadcast(before), "part")
        .withColumn("start", F.col("before") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("shard", F.least(F.floor(middle * shards / whole), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("part", "shard").orderBy("key")))
        .select("row", "part", "shard", "place"),
        "placed",
    )
    filled = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offset = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = filled.select("shard", "part", offset.alias("offset"))
    # One row per range, or two where a shard begins.
    return placed.join(F.broadcast(offsets), ["shard", "part"]).select(
        "row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Writes the documents to `folder`, one sub-folder a shard (shard=0, shard=1, ...), with their slots."""
    sized = docs.withColumns({"text_bytes": F.octet_length("text") + 1, "text_hash": F.xxhash64("text")})
    dealt = shard_rows(stored(sized, "sized"), "text_bytes", ["text_hash", "doc_id"], shards)
    dealt.drop("text_bytes", "text_hash").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are nearly equal in bytes, copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = shard_rows(stored(docs, "sizes"), "size", ["text_hash", "doc_id"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
