"""A model of delivery failures: P(target reports ERROR | message, source, target).

Training rows are deliveries (message x target consuming its topic) whose
outcome the tracing reported: the state of the target's entry in the
message's audit record. Features come from the message and its route only:
the target and source system, whether the body sets the target's own
failure flag, how many of the configured failure flags it sets, and body
size. Rows are split into training and held-out sets by a hash of the
request id, so the split is stable and spread over all partitions.
Training is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def training_rows(deliveries: DataFrame, records: DataFrame, flag_names: list[str]) -> DataFrame:
    """Deliveries with features and the traced outcome as label (1 = ERROR)."""
    observed = (
        records.select("traceID", F.inline("targetState"))
        .select("traceID", F.lower("system").alias("lsys"), F.upper("state").alias("observed"))
        .groupBy("traceID", "lsys").agg(F.first("observed").alias("observed"))
    )
    flags = F.from_json("body", "map<string,string>")
    set_flags = [F.coalesce(F.lower(flags[f]) == F.lit("true"), F.lit(False)).cast("int") for f in flag_names]
    # Features are taken before the join, so that no body moves for it.
    features = deliveries.select(
        "traceID", F.lower("target_system").alias("lsys"), "request_id", "target_id", "target_system", "source_system",
        F.coalesce(F.lower(flags[F.col("fail_flag")]) == F.lit("true"), F.lit(False)).cast("double").alias("own_flag"),
        (sum(set_flags[1:], set_flags[0]) if set_flags else F.lit(0)).cast("double").alias("flags_set"),
        F.log1p(F.length("body")).cast("double").alias("body_size"),
    )
    return features.join(observed.where(F.col("observed").isNotNull()), ["traceID", "lsys"]).select(
        "request_id", "target_id", "target_system", "source_system", "own_flag", "flags_set", "body_size",
        (F.col("observed") == F.lit("ERROR")).cast("double").alias("label"),
        (F.pmod(F.xxhash64("request_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def fit_and_score(rows: DataFrame, model_path: str) -> DataFrame:
    """Train on the training split, store the model at `model_path`, score the held-out split.

    Scoring uses the stored model as loaded back, which is how later jobs
    reuse it (and carries no training summary into the tasks).
    """
    stages = [
        StringIndexer(inputCols=["target_system", "source_system"], outputCols=["t_idx", "s_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["t_idx", "s_idx"], outputCols=["t_vec", "s_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["t_vec", "s_vec", "own_flag", "flags_set", "body_size"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    Pipeline(stages=stages).fit(rows.where(~F.col("held_out"))).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows.where(F.col("held_out")))
    return scored.select(
        "request_id", "target_id", "target_system",
        F.col("label").cast("int").alias("failed"),
        vector_to_array("probability")[1].alias("p_fail"),
        F.col("prediction").cast("int").alias("predicted"),
    )
