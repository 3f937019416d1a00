"""A recommender learned from who used which item how often.

Alternating least squares gives every member and item a short vector whose product
tells how much the member is drawn to the item. The trained model is a folder: the
vectors, the numbers that stand for members and items in them, and the known pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlens.operators.numbering import numbered
from setlens.storage import stored

#: Items with the longest vectors that every member is compared with.
FIRST_ITEMS = 1 << 14
#: Other items and members are compared in blocks of at most two to this power.
_BLOCK_BITS = 14
#: Scores held in memory at a time.
_SCORES = 1 << 22
_FOUND = pa.schema([("member_no", pa.int32()), ("item_no", pa.int32()), ("score", pa.float64())])


def train_recommender(events: DataFrame, member: str, item: str, folder: str, rank: int = 16, seed: int = 1) -> None:
    """Trains on all ``events`` and stores the model in ``folder``, which must not exist yet.

    Repeated events count by the logarithm of their number. Rows without member or item are left out.
    """
    spark = events.sparkSession
    named = events.select(F.col(member).alias("member"), F.col(item).alias("item")).dropna()
    counts = named.groupBy("member", "item").agg(F.log1p(F.count(F.lit(1))).cast("float").alias("weight"))
    counts.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    for side in ("member", "item"):
        numbered(pairs.select(F.col(side).alias("name"))).write.parquet(f"{folder}/{side}s")
        numbers = spark.read.parquet(f"{folder}/{side}s").withColumnsRenamed({"name": side, "no": f"{side}_no"})
        pairs = pairs.join(numbers, side)
    pairs.select("member_no", "item_no", "weight").write.parquet(f"{folder}/known")
    als = ALS(rank=rank, implicitPrefs=True, regParam=0.1, userCol="member_no", itemCol="item_no", ratingCol="weight", seed=seed)
    als.fit(spark.read.parquet(f"{folder}/known")).save(f"{folder}/model")


def _best(members: pa.Table, items: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """``member_no, item_no, score`` of each member's ``k`` best among ``items`` (ascending) that it does not know."""
    rank, k = vectors.shape[1], min(k, len(items))
    rows = max(1, _SCORES // len(items))
    for start in range(0, len(members), rows):
        some = members.slice(start, rows).combine_chunks()
        known = some.column("known").combine_chunks()
        scores = some.column("features").combine_chunks().flatten().to_numpy().reshape(-1, rank) @ vectors.T
        of, listed = pc.list_parent_indices(known).to_numpy(), known.flatten().to_numpy()
        at = np.minimum(np.searchsorted(items, listed), len(items) - 1)
        hit = items[at] == listed
        scores[of[hit], at[hit]] = -np.inf
        best = np.argpartition(scores, len(items) - k, axis=1)[:, len(items) - k :]
        score = np.take_along_axis(scores, best, axis=1).ravel()
        new = score > -np.inf
        columns = [np.repeat(some.column("member_no").to_numpy(), k)[new], items[best.ravel()[new]], score[new].astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["member_no", "item_no", "score"])


def _best_of_first(items: np.ndarray, vectors: np.ndarray, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(pa.Table.from_batches([batch]), items, vectors, k)

    return score


def _best_of_block(k: int):
    def score(members: pa.Table, items: pa.Table) -> pa.Table:
        if not (len(members) and len(items)):
            return _FOUND.empty_table()
        items = items.sort_by("item_no").combine_chunks()
        vectors = items.column("vector").combine_chunks().flatten().to_numpy().reshape(len(items), -1)
        return pa.Table.from_batches(_best(members, items.column("item_no").to_numpy(), vectors, k))

    return score


def recommend_new_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``member, rank, item, score``: the ``k`` items new to each member that the model in ``folder`` scores highest.

    The search is exact but need not score every item for every member. A score is at most the product of both
    vectors' lengths. So each member is compared with the items of the longest vectors first, and then only with
    blocks of items that are long enough to beat the ``k`` best found there.
    """
    model = ALSModel.load(f"{folder}/model")
    known = spark.read.parquet(f"{folder}/known").select("member_no", "item_no")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    lists = known.groupBy("member_no").agg(F.collect_list("item_no").alias("known"))
    members = stored(model.userFactors.withColumnRenamed("id", "member_no").withColumn("length", length).join(lists, "member_no"), "members")
    items = stored(model.itemFactors.select(F.col("id").alias("item_no"), "features", length.alias("item_length")), "items")

    longest = items.orderBy(F.desc("item_length"), "item_no").limit(FIRST_ITEMS).collect()
    if not longest:
        return spark.createDataFrame([], "member string, rank int, item string, score double")
    last = longest[-1]
    longest.sort(key=lambda r: r.item_no)
    numbers, vectors = np.array([r.item_no for r in longest], np.int32), np.array([r.features for r in longest], np.float32)
    schema = "member_no int, item_no int, score double"
    first = stored(members.select("member_no", "features", "known").mapInArrow(_best_of_first(numbers, vectors, k), schema), "first-scores")

    shorter = (F.col("item_length") < last.item_length) | ((F.col("item_length") == last.item_length) & (F.col("item_no") > last.item_no))
    band = F.floor(2 * F.log2(F.greatest("item_length", F.lit(1e-30))))
    rest = items.where(shorter).select("item_no", F.col("features").alias("vector"), "item_length", band.alias("band"))
    rest = rest.withColumn("part", F.shiftright("item_no", _BLOCK_BITS))
    blocks = rest.groupBy("band", "part").agg(F.max("item_length").alias("longest"))
    least = first.groupBy("member_no").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    may_beat = F.col("least").isNull() | (F.col("length") * F.col("longest") * 1.0001 >= F.col("least"))
    asked = members.join(least, "member_no", "left").join(F.broadcast(blocks), may_beat)
    asked = stored(asked.select("band", "part", F.shiftright("member_no", _BLOCK_BITS).alias("group"), "member_no", "features", "known"), "asked")
    offered = rest.join(asked.select("band", "part", "group").distinct(), ["band", "part"])
    offered = offered.select(*[F.col(c).alias(c) for c in ("band", "part", "group", "item_no", "vector")])  # columns of its own
    block = ["band", "part", "group"]
    more = asked.groupBy(*block).cogroup(offered.groupBy(*block)).applyInArrow(_best_of_block(k), schema)

    best = Window.partitionBy("member_no").orderBy(F.desc("score"), "item_no")
    new = first.unionByName(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = [spark.read.parquet(f"{folder}/{side}s").withColumnsRenamed({"name": side, "no": f"{side}_no"}) for side in ("member", "item")]
    return new.join(names[0], "member_no").join(names[1], "item_no").select("member", F.col("rank").cast("int"), "item", "score")
