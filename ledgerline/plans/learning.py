"""Models trained with Spark MLlib on the warehouse.

* ``fraud_scores``: a gradient-boosted tree classifier learned from reviewed
  chargebacks, scoring every transaction from its own attributes.
* ``spend_segments``: k-means segments of users from their monthly metrics.

Training and scoring are distributed MLlib jobs; features are built with
DataFrame expressions and MLlib transformers, never in Python per row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.plans.audits import dispute_facts
from ledgerline.plans.reports import cross_source_dedup
from ledgerline.plans.warehouse import Warehouse

# Model inputs. A small tree ensemble over few inputs generalises best on the
# ~1-2 thousand reviewed chargebacks a build sees; wider inputs overfit. Tree
# depth and count were chosen by 3-fold cross-validation on training rows.
CATEGORICAL = ["business_type", "category_norm"]
NUMERIC = ["amount_d", "is_usd", "known_user", "hour"]
HOLD_OUT_DIGITS = ["0", "1", "2", "3"]


# Fixed number of training partitions: sampling inside MLlib (initial centres,
# split candidates) depends on how rows are laid out, so training data is put
# in a layout that does not depend on the shuffles that produced it.
TRAINING_PARTITIONS = 16


def _stable_layout(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(TRAINING_PARTITIONS, key).sortWithinPartitions(key)


def fraud_features(w: Warehouse) -> DataFrame:
    """One row per transaction (cross-source de-duplicated) with model inputs only."""
    x = cross_source_dedup(w)
    known = w.dim_users.select(F.col("user_id").alias("__u"), F.lit(1.0).alias("known_user"))
    j = x.join(known, x.user_id == known.__u, "left")
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    hour = F.coalesce(F.hour("timestamp"), F.lit(-1)).cast("double")
    return j.select(
        "tx_id",
        F.coalesce("currency", F.lit("<null>")).alias("currency"),
        F.coalesce("category", F.lit("<null>")).alias("category"),
        rules.merchant_business_type("merchant").alias("business_type"),
        "source_system",
        amount.alias("amount_d"),
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("log_amount"),
        hour.alias("hour"),
        ((hour >= 0) & (hour < 6)).cast("double").alias("is_night"),
        (amount < 0).cast("double").alias("is_negative"),
        F.coalesce("known_user", F.lit(0.0)).alias("known_user"),
        F.coalesce(F.dayofweek("timestamp"), F.lit(0)).cast("double").alias("day_of_week"),
        F.coalesce((F.col("currency") == "USD").cast("double"), F.lit(0.0)).alias("is_usd"),
        F.coalesce(F.lower(F.trim("category")), F.lit("<null>")).alias("category_norm"),
    )


def labelled(w: Warehouse, features: DataFrame) -> DataFrame:
    labels = dispute_facts(w).filter(F.col("found") & F.col("is_fraud").isNotNull()).select(
        "tx_id", F.col("is_fraud").cast("double").alias("label"))
    return features.join(labels, "tx_id")


def is_held_out(tx_id: str = "tx_id"):
    return F.substring(F.col(tx_id), -1, 1).isin(HOLD_OUT_DIGITS)


def fraud_pipeline(seed: int = 17) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=2, maxIter=40, stepSize=0.1,
                        seed=seed)
    return Pipeline(stages=idx + [ohe, vec, gbt])


def fraud_scores(w: Warehouse, seed: int = 17) -> DataFrame:
    """(tx_id, fraud_score in [0, 1]) for every transaction; trained on non-held-out labels."""
    feats = fraud_features(w).checkpoint()
    train = _stable_layout(labelled(w, feats).filter(~is_held_out()), "tx_id").checkpoint()
    model = fraud_pipeline(seed).fit(train)
    scored = model.transform(feats)
    return scored.select("tx_id", vector_to_array("probability")[1].alias("fraud_score"))


def held_out_auc(w: Warehouse, scores: DataFrame) -> tuple[float, int]:
    """Area under the ROC curve of ``scores`` on the held-out labelled rows, and their count."""
    held = labelled(w, fraud_features(w)).filter(is_held_out()).select("tx_id", "label")
    j = held.join(scores, "tx_id")
    n = j.count()
    if n == 0 or j.select("label").distinct().count() < 2:
        return float("nan"), n
    ev = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(j), n


SEGMENT_FEATURES = ["months_active", "avg_monthly_amount", "avg_monthly_count", "avg_transaction_amount",
                    "avg_categories", "avg_merchants", "max_monthly_amount"]


def spend_segments(w: Warehouse, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural spending segments of users from their monthly metrics (k-means on scaled features)."""
    m = w.fct_user_metrics.filter(F.col("user_id").isNotNull())
    per_user = m.groupBy("user_id").agg(
        F.countDistinct("month_start").cast("double").alias("months_active"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_monthly_amount"),
        F.avg(F.col("transaction_count").cast("double")).alias("avg_monthly_count"),
        (F.sum(F.col("total_amount").cast("double")) / F.sum("transaction_count")).alias("avg_transaction_amount"),
        F.avg(F.col("unique_categories").cast("double")).alias("avg_categories"),
        F.avg(F.col("unique_merchants").cast("double")).alias("avg_merchants"),
        F.max(F.col("total_amount").cast("double")).alias("max_monthly_amount"))
    per_user = _stable_layout(per_user.na.fill(0.0, SEGMENT_FEATURES), "user_id").checkpoint()
    vec = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    model = Pipeline(stages=[vec, scaler, km]).fit(per_user)
    return model.transform(per_user).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
