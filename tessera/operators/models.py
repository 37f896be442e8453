"""Helpers around Spark ML estimators: grids fitted in parallel, id mapping
for factorisation, saved-model round trips and tree introspection.

Fitting is Spark ML's own distributed training; the helpers only arrange
grids and collect the handful of metrics each fit produces (one number per
grid point, never data-sized).
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from threading import Lock

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import with_row_number
from tessera.session import cut_lineage

INT_MAX = 2**31 - 1


def fit_grid(fit_one: Callable[[dict], object], grid: Sequence[dict], parallelism: int = 4) -> list:
    """Run ``fit_one`` for each grid point, several at a time (Spark schedules the jobs).

    Points start in the order given, each as soon as a fit has ended: put the
    slowest first.
    """
    with ThreadPool(max(1, min(parallelism, len(grid)))) as pool:
        return pool.map(fit_one, list(grid), chunksize=1)


class BestModel:
    """The model of least error among fits that run side by side; nothing holds the others."""

    def __init__(self):
        self._lock, self._order, self.model = Lock(), None, None

    def offer(self, model: object, error: float | None, place: int) -> None:
        """``place`` decides between equal errors; null is worse than any error."""
        order = (float("inf") if error is None else error, place)
        with self._lock:
            if self._order is None or order < self._order:
                self._order, self.model = order, model


def fit_als_grid(fit_one: Callable[[dict], object], grid: Sequence[dict], parallelism: int = 4) -> list:
    """``fit_grid`` for factorisations, whose ratings, factors and shuffle files are as large as the data.

    Spark deletes them once the driver has collected the objects that stand for
    them, which may be long after all fits have ended; so this is asked for
    after every fit.
    """
    def fit_and_free(point: dict) -> object:
        found = fit_one(point)
        gc.collect()
        SparkSession.active()._jvm.System.gc()
        return found

    return fit_grid(fit_and_free, grid, parallelism)


def ids_fit_int(df: DataFrame, *cols: str) -> bool:
    """True when every id in ``cols`` lies in the 32-bit range ALS needs."""
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return all(row[f"lo{i}"] is None or (row[f"lo{i}"] >= -INT_MAX - 1 and row[f"hi{i}"] <= INT_MAX)
               for i in range(len(cols)))


def dense_ids(df: DataFrame, col: str) -> DataFrame:
    """Map each distinct id to 0..N-1 by ascending id (distributed numbering)."""
    return with_row_number(df.select(col).distinct(), [F.col(col)], "_n").select(
        col, (F.col("_n") - 1).cast("int").alias(f"{col}_ix"))


class IdMapping:
    """Translate 64-bit user and item ids to the 32-bit ids ALS works with, and back.

    When the ids already fit 32 bits they are used as they are (no join).
    """

    def __init__(self, ratings: DataFrame, user: str, item: str):
        self.user, self.item = user, item
        self.direct = ids_fit_int(ratings, user, item)
        if not self.direct:
            self.users = cut_lineage(dense_ids(ratings, user))
            self.items = cut_lineage(dense_ids(ratings, item))

    def encode(self, df: DataFrame) -> DataFrame:
        if self.direct:
            # An id beyond 32 bits was not in the ratings: it becomes null, as in the mapped case.
            return (df.withColumn("_uid", F.col(self.user).try_cast("int"))
                    .withColumn("_iid", F.col(self.item).try_cast("int")))
        out = df.join(self.users, self.user, "left").withColumnRenamed(f"{self.user}_ix", "_uid")
        return out.join(self.items, self.item, "left").withColumnRenamed(f"{self.item}_ix", "_iid")

    def decode_users(self, df: DataFrame, col: str = "id") -> DataFrame:
        if self.direct:
            return df.withColumn(self.user, F.col(col).cast("bigint"))
        m = self.users.withColumnRenamed(f"{self.user}_ix", col)
        return df.join(m, col)

    def decode_items(self, df: DataFrame, col: str = "id") -> DataFrame:
        if self.direct:
            return df.withColumn(self.item, F.col(col).cast("bigint"))
        m = self.items.withColumnRenamed(f"{self.item}_ix", col)
        return df.join(m, col)


def als_blocks(df: DataFrame) -> int:
    """User and item block count for ALS: ``spark.tessera.als.blocks``, or one block per 20 million ratings.

    Every step of a fit runs one task per block, and sends the factors of a
    user to every block that holds an item of theirs.  More blocks than memory
    asks for (some 50 bytes a rating while a block is built) therefore only
    multiply what is shuffled.  The count lies between 2 and 1,000.  The rows
    are counted here, so call this once for all fits of a grid.
    """
    asked = df.sparkSession.conf.get("spark.tessera.als.blocks", None)
    return int(asked) if asked else min(max(2, df.count() // 20_000_000), 1000)


def als(rank: int, max_iter: int, reg: float, implicit: bool = False, alpha: float = 1.0,
        seed: int = 42, blocks: int | None = None) -> ALS:
    """An ALS estimator over the encoded columns ``_uid``, ``_iid`` and ``rating``.

    Factors are checkpointed every other iteration: with that, Spark deletes the
    shuffle files of the iterations before.
    """
    est = ALS(userCol="_uid", itemCol="_iid", ratingCol="rating", rank=rank, maxIter=max_iter,
              regParam=reg, implicitPrefs=implicit, alpha=alpha, seed=seed,
              coldStartStrategy="nan", nonnegative=False, checkpointInterval=2)
    if blocks:
        est = est.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return est


def save_and_reload_als(model: ALSModel, path: str) -> ALSModel:
    model.write().overwrite().save(path)
    return ALSModel.load(path)


def scored(df: DataFrame) -> DataFrame:
    """Rows whose prediction is neither null nor NaN."""
    p = F.col("prediction")
    return df.where(p.isNotNull() & ~F.isnan(p))


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Node table of a saved decision tree: one row per node with parent and depth.

    Read from the model's saved node data.  Depth comes from walking the
    child links level by level (one join per level, at most the tree depth);
    each level is written, so that the next one does not repeat the joins.
    """
    nodes = spark.read.parquet(model_path + "/data")
    base = nodes.select(F.col("id").alias("node_id"), "prediction", "impurity", "gain",
                        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
                        F.col("split.featureIndex").alias("fi"),
                        F.col("split.leftCategoriesOrThreshold").alias("lct"),
                        F.col("split.numCategories").alias("ncat"))
    edges = (base.where(F.col("left") >= 0)
             .select(F.col("node_id").alias("parent_id"),
                     F.explode(F.array("left", "right")).alias("node_id")))
    edges = cut_lineage(edges)
    with_parent = cut_lineage(base.join(edges, "node_id", "left"))
    level = with_parent.where(F.col("parent_id").isNull()).select("node_id", F.lit(0).alias("depth"))
    depths = [level]
    d = 0
    while True:
        d += 1
        level = cut_lineage(edges.join(level.withColumnRenamed("node_id", "parent_id"), "parent_id")
                            .select("node_id", F.lit(d).alias("depth")))
        if level.isEmpty():
            break
        depths.append(level)
    depth = depths[0]
    for part in depths[1:]:
        depth = depth.unionByName(part)
    is_leaf = F.col("left") < 0
    out = with_parent.join(depth, "node_id").select(
        F.col("node_id").cast("int"), F.col("parent_id").cast("int"), F.col("depth").cast("int"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("fi")).cast("int").alias("feature"),
        F.when(~is_leaf & (F.col("ncat") < 0), F.col("lct")[0]).cast("double").alias("threshold"),
        F.when(~is_leaf, F.col("gain")).cast("double").alias("gain"),
        F.col("impurity").cast("double"), F.col("prediction").cast("double"))
    return out


def forest_split_gains(spark: SparkSession, model_path: str) -> DataFrame:
    """Split nodes of a saved forest: (tree_id, feature, gain), one row per split."""
    data = spark.read.parquet(model_path + "/data")
    return (data.where(F.col("nodeData.leftChild") >= 0)
            .select(F.col("treeID").alias("tree_id"), F.col("nodeData.split.featureIndex").alias("feature"),
                    F.col("nodeData.gain").alias("gain")))
