"""Fraud classifier: stratified split, boosted trees, scoring and metrics.

The split and the metrics are exact and distributed. Ranks inside a label are
prefix counts over hash buckets, so no label sends all its users to one task;
the ROC AUC counts score pairs through per-score label counts and bucket
offsets instead of a global sort into one partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.ranks import totals_below
from riskframe.session import checkpoint_root

# Classifier settings of the fraud model: learning rate 0.05, trees of depth 5
# (about 31 leaves), row and feature sampling 0.8, seed 42.
GBT_PARAMS = {
    "stepSize": 0.05,
    "maxDepth": 5,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": 42,
}
FULL_ROUNDS = 400
SPLIT_BUCKETS = 1024

# Trees take hundreds of short passes over the rows, and each costs some time for every
# partition. So beyond so many partitions these grow first, up to a size that fits into memory.
ROWS_PER_PARTITION = 50_000
FEW_PARTITIONS = 64
MOST_ROWS_PER_PARTITION = 250_000


def stratified_split(
    users: DataFrame,
    label: str = "is_fraud",
    seed: int = 42,
    share: tuple[int, int] = (1, 5),
    buckets: int = SPLIT_BUCKETS,
) -> DataFrame:
    """Seeded split of distinct users into ``train`` and ``val`` by label.

    ``val`` gets ``ceil(N * share)`` users overall and ``floor`` or ``ceil`` of
    ``m * share`` for a label with ``m`` users. Users are ordered by a seeded
    hash of the id, so the split depends only on seed and data, never on the
    partitioning or on any feature.
    """
    num, den = share
    hashed = users.select("id_user", label).withColumn("h", F.xxhash64(F.lit(seed), F.col("id_user")))
    hashed = hashed.withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)))
    per_bucket = hashed.groupBy(label, "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_bucket.select(
        label,
        "bucket",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy(label).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    # Quotas: floor(m * share) per label, and the remaining seats of
    # ceil(N * share) to the labels with the largest remainders.
    per_label = per_bucket.groupBy(label).agg(F.sum("n").alias("m"))
    everyone = Window.partitionBy()
    quotas = per_label.withColumns(
        {
            "base": F.floor(F.col("m") * num / den),
            "rest": F.pmod(F.col("m") * num, F.lit(den)),
            "target": F.ceil(F.sum("m").over(everyone) * num / den),
        }
    )
    quotas = quotas.withColumns(
        {
            "left": F.col("target") - F.sum("base").over(everyone),
            "order": F.row_number().over(Window.orderBy(F.desc("rest"), F.asc(label))),
        }
    )
    quotas = quotas.select(
        label,
        (F.col("base") + ((F.col("order") <= F.col("left")) & (F.col("rest") > 0)).cast("long")).alias("quota"),
    )
    inner = Window.partitionBy(label, "bucket").orderBy("h", "id_user")
    ranked = hashed.withColumn("rn", F.row_number().over(inner)).join(offsets, [label, "bucket"])
    ranked = ranked.join(F.broadcast(quotas), label)
    subset = F.when(F.col("offset") + F.col("rn") <= F.col("quota"), "val").otherwise("train")
    return ranked.select("id_user", label, subset.alias("subset"))


def train_classifier(
    table: DataFrame,
    features: list[str],
    label: str = "is_fraud",
    rounds: int = FULL_ROUNDS,
    **params,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on ``features`` of ``table``.

    Trees sample rows by their place, so the rows are first put in an order that
    depends on the data alone: the same attempts give the same trees, however they
    were partitioned. They are kept in this order while the trees grow, since the classifier
    reads them several times before its first tree.
    """
    checkpoint_root(table.sparkSession)
    settings = {**GBT_PARAMS, **params}
    parts = partitions_for(table.count())
    rows = in_single_precision(table, features).select(*features, label)
    placed = rows.repartition(parts, *features, label).sortWithinPartitions(*features, label)
    assembled = assemble(placed, features).select("features", F.col(label).cast("double").alias("label"))
    assembled = assembled.persist(StorageLevel.DISK_ONLY)
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=rounds, checkpointInterval=10, **settings
    )
    try:
        return gbt.fit(assembled)
    finally:
        assembled.unpersist()


def partitions_for(rows: int) -> int:
    """How many partitions the classifier trains on. It depends on the data alone, as trees do."""
    return max(min(1 + rows // ROWS_PER_PARTITION, FEW_PARTITIONS), 1 + rows // MOST_ROWS_PER_PARTITION)


def in_single_precision(table: DataFrame, features: list[str]) -> DataFrame:
    """``table`` as the classifier reads it.

    A standard deviation differs in its last bits with the order in which tasks merge their
    results. Single precision drops these bits.
    """
    return table.withColumns({name: F.col(name).cast("float") for name in features})


def assemble(table: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators read."""
    return VectorAssembler(inputCols=features, outputCol="features").transform(table)


def predict_proba(model: GBTClassificationModel, table: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_fraud``, the predicted probability of class 1."""
    scored = model.transform(assemble(in_single_precision(table, features), features))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p_fraud"))


def tree_summary(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree of the ensemble: weight, node count and depth."""
    rows = [
        (i, float(w), int(t.numNodes), int(t.depth))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree int, weight double, num_nodes int, depth int")


def top_features(spark: SparkSession, model: GBTClassificationModel, names: list[str], k: int = 5) -> DataFrame:
    """The ``k`` most important features, importances normalised to sum to 1."""
    values = model.featureImportances.toArray()
    total = float(values.sum()) or 1.0
    rows = [(n, float(v) / total) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = [F.desc("importance"), F.asc("feature")]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature", "importance")


def roc_auc(scored: DataFrame, score: str, label: str = "is_fraud") -> DataFrame:
    """Exact ROC AUC with ties counting half: ``n_pos, n_neg, auc`` in one row.

    Rows are first counted per distinct score; each positive then wins over the
    negatives with a smaller one.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    ranked = totals_below(per_score.withColumn("all", F.lit(0)), "all", score, ["neg"])
    won = F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))
    pairs = ranked.select("pos", "neg", won.alias("won"))
    total = pairs.agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum("won").alias("won"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("won") / (F.col("n_pos") * F.col("n_neg")))
    return total.select(
        F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
        auc.cast("double").alias("auc"),
    )


def f1_score(scored: DataFrame, prediction: str, label: str = "is_fraud") -> DataFrame:
    """Confusion counts and the F1 of the positive (fraud) class."""
    p, y = F.col(prediction), F.col(label)
    counts = scored.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den).cast("double"))


def prior_threshold(scores: DataFrame, score: str, positive_share: float, accuracy: int = 10000) -> float:
    """Score threshold above which about ``positive_share`` of the rows lie.

    Chosen on training scores only; the approximate quantile has a rank error
    of at most ``1 / accuracy`` of the rows.
    """
    q = min(max(1.0 - positive_share, 0.0), 1.0)
    row = scores.agg(F.percentile_approx(score, q, accuracy).alias("t")).first()
    return float(row["t"]) if row and row["t"] is not None else 0.5


def review_tradeoff(scored: DataFrame, score: str = "p_fraud", label: str = "is_fraud") -> DataFrame:
    """Users flagged rightly and wrongly at each threshold from 1 to 99 per cent.

    Users are first counted by the highest threshold that flags them.
    """
    percents = F.sequence(F.lit(1), F.lit(99))
    highest = F.size(F.filter(percents, lambda p: F.col(score) >= p / F.lit(100.0)))
    counts = scored.groupBy(highest.alias("highest")).agg(
        F.count_if(F.col(label) == 1).alias("tp"), F.count_if(F.col(label) == 0).alias("fp")
    )
    # A threshold of 0 stands for all users.
    reached = counts.select(F.explode(F.sequence(F.lit(0), "highest")).alias("threshold_pct"), "tp", "fp")
    flagged = reached.groupBy("threshold_pct").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    fraud = flagged.where("threshold_pct = 0").select(F.col("tp").alias("fraud"), F.lit(1).alias("one"))
    steps = scored.sparkSession.range(1, 100).select(F.col("id").cast("int").alias("threshold_pct"), F.lit(1).alias("one"))
    out = steps.join(flagged, "threshold_pct", "left").join(F.broadcast(fraud), "one", "left").fillna(0)
    fn = F.col("fraud") - F.col("tp")
    return out.select(
        "threshold_pct",
        "tp",
        "fp",
        fn.alias("fn"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", "fraud").alias("recall"),
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + fn).alias("f1"),
    )
