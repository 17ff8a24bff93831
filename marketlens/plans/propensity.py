"""Click propensity: learn the chance that an impression is clicked from its title,
device, country, group and cohort membership, then score every title.

Logistic regression's loss is a sum over impressions, and impressions with the
same features add identical terms. Training therefore runs on one row per
distinct feature combination and label, weighted by its number of impressions:
the same model as training on every impression, from a table whose size is
bounded by the number of combinations rather than by traffic. Each impression
is assigned to the training or held-out side by a hash of its contents, so the
split is reproducible and needs no sampling.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import join_bounded
from marketlens.plans.cohort import qualified_cohort
from marketlens.session import prepare_session, work_dir
from marketlens.sources.tables import SCHEMAS, scan_table

FEATURES = ["title_key", "device", "country", "grp", "in_cohort"]
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def click_examples(impressions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Impressions with a known click outcome, reduced to weighted examples per
    (split, features, label)."""
    members = cohort.where(F.col("account_id").isNotNull()).withColumn("in_cohort", F.lit(True))
    # the cohort is broadcast once counted small, so the account that holds a
    # large share of impressions never meets a shuffle on account_id
    rows = join_bounded(impressions.where(F.col("clicked").isNotNull()), members, "account_id", "left")
    all_cols = [F.col(f.name) for f in SCHEMAS["impressions"].fields]
    rows = rows.select(
        F.coalesce(F.col("title_id").cast("string"), F.lit("none")).alias("title_key"),
        F.coalesce("device", F.lit("none")).alias("device"),
        F.coalesce("country", F.lit("none")).alias("country"),
        F.coalesce("grp", F.lit("none")).alias("grp"),
        F.coalesce("in_cohort", F.lit(False)).cast("string").alias("in_cohort"),
        (F.col("clicked") > 0).cast("double").alias("label"),
        (F.pmod(F.xxhash64(*all_cols), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )
    return rows.groupBy("held_out", *FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_click_model(examples: DataFrame, reg: float = 1e-4, num_features: int = 1 << 18, max_iter: int = 1000):
    """A weighted logistic regression over hashed categorical features, trained
    until its loss settles. Each iteration is one pass over the examples; a fit
    that has not settled after ``max_iter`` of them gives a warning."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(weightCol="weight", regParam=reg, maxIter=max_iter, standardization=False)
    model = Pipeline(stages=[hasher, lr]).fit(examples.where(~F.col("held_out")))
    if model.stages[-1].summary.totalIterations >= max_iter:
        warnings.warn(f"click model not settled after {max_iter} iterations", stacklevel=2)
    return model


def holdout_auc(model, examples: DataFrame) -> float:
    scored = model.transform(examples.where(F.col("held_out")))
    evaluator = BinaryClassificationEvaluator(weightCol="weight", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))


def score_titles(model, examples: DataFrame, auc: float | None = None) -> DataFrame:
    """Per title: impressions, clicks, observed and predicted click-through
    (mean predicted probability over the title's impressions)."""
    prob = F.element_at(vector_to_array("probability"), 2)
    scored = model.transform(examples).select("title_key", "label", "weight", prob.alias("_p"))
    per_title = scored.groupBy("title_key").agg(
        F.sum("weight").cast("bigint").alias("impressions"),
        F.sum(F.col("weight") * F.col("label")).cast("bigint").alias("clicks"),
        (F.sum(F.col("weight") * F.col("_p")) / F.sum("weight")).alias("predicted_ctr"),
    )
    return per_title.select(
        F.when(F.col("title_key") != "none", F.col("title_key").cast("bigint")).alias("title_id"),
        "impressions",
        "clicks",
        (F.col("clicks") / F.col("impressions")).alias("observed_ctr"),
        "predicted_ctr",
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def click_propensity(impressions: DataFrame, cohort: DataFrame) -> DataFrame:
    examples = click_examples(impressions, cohort).checkpoint(eager=True)
    model = fit_click_model(examples)
    return score_titles(model, examples, holdout_auc(model, examples))


def run_click_propensity_model(spark: SparkSession, source: str) -> DataFrame:
    prepare_session(spark)
    work_dir(spark)
    impressions = scan_table(spark, source, "impressions")
    cohort = qualified_cohort(scan_table(spark, source, "resumes"))
    return click_propensity(impressions, cohort)
