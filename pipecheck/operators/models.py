"""Models learned with Spark ML pipelines (tokenise, hash, fit) on the cluster.

Text features are hashed term frequencies, so the feature space is fixed in size
however large the vocabulary grows, and both fitting and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKENS = r"[^A-Za-z_]+"


def issue_class(issue_id):
    """The issue id without its final ``-<digits>`` (``null-buyer-017`` is ``null-buyer``)."""
    return F.regexp_replace(issue_id, r"-[0-9]+$", "")


def _text_features(col: str, out: str, n_features: int) -> list:
    return [
        RegexTokenizer(inputCol=col, outputCol=f"{out}_tok", pattern=TOKENS, toLowercase=True),
        HashingTF(inputCol=f"{out}_tok", outputCol=f"{out}_tf", numFeatures=n_features),
    ]


def fix_success(train: DataFrame, score: DataFrame) -> DataFrame:
    """Probability that the repair loop fixes a run within the attempt limit.

    ``train`` has ``label`` (1 fixed, 0 gave up) and the incident text columns; only
    incident columns are features: the issue class, error log, pipeline code, runbook
    presence and the changed file's folder. Without training rows there are no scores.
    """
    if train.isEmpty():
        return score.sparkSession.createDataFrame([], "run_id string, p_fixed double")

    def prep(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.concat_ws(" ", issue_class(F.col("issue_id")), F.col("error_log"), F.col("pipeline_code"),
                        F.regexp_replace(F.coalesce("file_path", F.lit("nofile")), "[^A-Za-z_]+", " "),
                        F.when(F.length(F.coalesce("runbook", F.lit(""))) > 0, "hasrunbook").otherwise("norunbook"),
                        ).alias("_text"),
        )

    stages = _text_features("_text", "t", 1 << 14) + [
        IDF(inputCol="t_tf", outputCol="features", minDocFreq=0),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(prep(train))
    scored = model.transform(prep(score))
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_fixed"))


def error_class(train: DataFrame, score: DataFrame) -> DataFrame:
    """Issue class predicted from the error log: TF-IDF of log words, multinomial logistic regression.

    ``train`` has ``error_log`` and ``label_class``; ``score`` has ``run_id`` and
    ``error_log``. Predictions are always one of the classes seen in training; without training rows there are none.
    """
    if train.isEmpty():
        return score.sparkSession.createDataFrame([], "run_id string, predicted_class string")
    indexer = StringIndexer(inputCol="label_class", outputCol="label", handleInvalid="skip")
    stages = _text_features("error_log", "e", 1 << 14) + [
        IDF(inputCol="e_tf", outputCol="features", minDocFreq=1),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=60, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[-2].labels
    to_class = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)
    scored = model.transform(score.withColumn("label_class", F.lit(labels[0])))
    return to_class.transform(scored).select("run_id", "predicted_class")


def volume_anomalies(counts: DataFrame, history: int = 28, min_history: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Flag load batches whose row count is far from the same hour's recent history.

    ``counts`` has ``batch_id`` (yyyymmddhh) and ``row_count``. Expected volume is the
    mean of the previous ``history`` batches at the same hour of day; a batch is
    anomalous when its z-score exceeds ``z_limit`` with at least ``min_history``
    earlier batches. Windows are partitioned by hour of day.
    """
    hour = (F.col("batch_id") % 100).cast("int")
    w = Window.partitionBy("hour").orderBy("batch_id").rowsBetween(-history, -1)
    c = counts.withColumn("hour", hour)
    out = c.select(
        "batch_id", "hour", "row_count",
        F.avg("row_count").over(w).alias("expected"),
        F.stddev_samp("row_count").over(w).alias("stddev"),
        F.count("row_count").over(w).alias("n_history"),
    )
    z = F.try_divide(F.col("row_count") - F.col("expected"), F.col("stddev"))
    return out.withColumn("z", z).withColumn(
        "anomalous",
        (F.col("n_history") >= min_history) & F.coalesce(F.abs(F.col("z")) > z_limit, F.col("row_count") != F.col("expected")),
    )
