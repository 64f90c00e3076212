"""Learned models over the claim master and the status log (Spark MLlib).

Every model is a Spark ML pipeline: feature encoding (string indexing and
one-hot encoding of categories, vector assembly of counts and flags) and a
distributed learner. Training data are the claims or steps whose outcome is
known; scores are produced for the open ones. Fitting runs as Spark jobs
(tree aggregation of gradients or statistics), so it scales with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, NGram, OneHotEncoder, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import days
from claimlens.functions.rules import ACTIVE_CATEGORIES, TERMINAL_CATEGORIES

SEED = 7
# Claims are compared as they stood so many days after their first transition, a point
# that open claims have reached too.
LANDMARK_DAYS = 7
CATEGORICAL = ("insurance_vertical", "claim_type_category", "early_state")
NUMERIC = ("report_in_policy", "loss_in_policy", "steps", "actions", "documents")


def _in_policy(d: str):
    return F.coalesce(F.col(d).between(F.col("policy_start_date"), F.col("policy_end_date")),
                      F.lit(False)).cast("double")


def landmark_claims(master: DataFrame, transitions: DataFrame, *, landmark_days: int = LANDMARK_DAYS) -> DataFrame:
    """One row per claim with a log: features at the landmark, and what became of it.

    The features count only transitions up to ``landmark_days`` after the first one.
    ``resolved_ts`` is the first terminal transition; ``comparable`` tells whether the claim
    was still undecided at the landmark, as the open claims to be scored were.
    """
    at = F.col("transition_ts")
    state = F.lower(F.trim("status_category"))
    timed = transitions.filter(F.col("claim_id").isNotNull() & at.isNotNull())
    lives = timed.groupBy("claim_id").agg(F.min(at).alias("first_ts"), F.max(at).alias("last_ts"),
                                          F.min(F.when(state.isin(*TERMINAL_CATEGORIES), at)).alias("resolved_ts"))
    cut = F.col("first_ts") + F.make_dt_interval(F.lit(landmark_days))
    early = timed.join(lives, "claim_id").filter(at <= cut).groupBy("claim_id").agg(
        F.count(F.lit(1)).cast("double").alias("steps"),
        F.count_if(rules.is_action_required()).cast("double").alias("actions"),
        F.count_if(rules.is_document_friction()).cast("double").alias("documents"),
        F.max(F.struct(at, state.alias("state")))["state"].alias("early_state"))
    claims = master.dropDuplicates(["claim_id"]).select(
        "claim_id", "insurance_vertical", "claim_type_category", "ops_is_terminal_status", "ops_reached_settled_flag",
        F.coalesce("fin_total_payout_amount_usd", F.lit(0.0)).alias("paid_usd"),
        _in_policy("reported_date").alias("report_in_policy"), _in_policy("loss_date").alias("loss_in_policy"))
    return (claims.join(lives, "claim_id").join(early, "claim_id").fillna({c: "(none)" for c in CATEGORICAL})
            .withColumn("comparable", F.col("resolved_ts").isNull() | (F.col("resolved_ts") > cut)))


def _encoder(categorical, numeric):
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric),
                                  outputCol="features", handleInvalid="keep"))
    return stages


def fit(rows: DataFrame, label: Column, learner, *, categorical=CATEGORICAL, numeric=NUMERIC):
    """A fitted pipeline of encoders and ``learner``; the rows are kept while it learns, and then released."""
    rows = rows.withColumn("label", label.cast("double")).filter(F.col("label").isNotNull()).persist()
    try:
        return MLPipeline(stages=[*_encoder(categorical, numeric), learner]).fit(rows)
    finally:
        rows.unpersist()


def finished(claims: DataFrame) -> DataFrame:
    """Claims to learn from: decided by now, but not yet at the landmark."""
    return claims.filter((F.col("ops_is_terminal_status") == 1) & F.col("comparable"))


def fit_settlement(claims: DataFrame):
    """Learns whether a claim settles."""
    return fit(finished(claims), F.col("ops_reached_settled_flag"), LogisticRegression(maxIter=50, regParam=0.01))


def fit_resolution(claims: DataFrame):
    """Learns the days from a claim's first transition to its first terminal one."""
    return fit(finished(claims), days("first_ts", "resolved_ts"), LinearRegression(maxIter=50, regParam=0.1))


def fit_payout(claims: DataFrame):
    """Learns what a claim pays in the mean, counting claims without a payment as 0."""
    return fit(finished(claims), F.col("paid_usd"), LinearRegression(maxIter=50, regParam=0.1))


def _open(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("ops_is_terminal_status") == 0)


def settlement_outcome(claims: DataFrame) -> DataFrame:
    """Probability that each open claim settles, from :func:`landmark_claims`."""
    return fit_settlement(claims).transform(_open(claims)).select(
        "claim_id", "insurance_vertical", vector_to_array("probability")[1].alias("settle_probability"),
        (F.col("prediction") == 1).alias("predicted_to_settle"))


def resolution_time(claims: DataFrame) -> DataFrame:
    """Predicted days from first transition to a decision for open claims, at least those that have passed."""
    passed = days("first_ts", "last_ts")
    return fit_resolution(claims).transform(_open(claims)).select(
        "claim_id", "insurance_vertical", passed.alias("days_so_far"),
        F.greatest(F.col("prediction"), passed.cast("double")).alias("predicted_resolution_days"))


def payout_amount(claims: DataFrame) -> DataFrame:
    """What each open claim is expected to pay, the chance that it pays nothing included."""
    return fit_payout(claims).transform(_open(claims)).select(
        "claim_id", "insurance_vertical", "claim_type_category",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("expected_payout_usd"))


STEP_CATEGORICAL = ("insurance_vertical", "state", "entry")


def waiting_steps(steps: DataFrame, master: DataFrame) -> DataFrame:
    """Steps in active statuses with what is known on entering them; each claim weighs 1 in all."""
    claims = master.select("claim_id", "insurance_vertical").dropDuplicates(["claim_id"])
    state = F.lower(F.trim("status_category"))
    rows = (steps.filter(F.col("claim_id").isNotNull() & ~state.isin(*TERMINAL_CATEGORIES)).join(claims, "claim_id")
            .select("claim_id", "insurance_vertical", "is_current_step", state.alias("state"),
                    F.lower(F.trim("TransitionType")).alias("entry"), F.log1p("step_sequence").alias("step"), "days_in_step"))
    weights = rows.groupBy("claim_id").agg((1 / F.count(F.lit(1))).alias("weight"))
    return rows.join(weights, "claim_id").fillna({c: "(none)" for c in STEP_CATEGORICAL})


def fit_stuck(rows: DataFrame, *, idle_days: int = 14):
    """Learns from past steps whether a claim waits more than ``idle_days`` before it moves on."""
    past = rows.filter(~F.col("is_current_step") & F.col("days_in_step").isNotNull())
    return fit(past, F.col("days_in_step") > idle_days, LogisticRegression(maxIter=50, regParam=0.001, weightCol="weight"),
               categorical=STEP_CATEGORICAL, numeric=("step",))


def stuck_risk(steps: DataFrame, master: DataFrame, *, idle_days: int = 14) -> DataFrame:
    """Probability that each open claim stays idle beyond ``idle_days`` in its current status."""
    rows = waiting_steps(steps, master)
    return fit_stuck(rows, idle_days=idle_days).transform(rows.filter("is_current_step")).select(
        "claim_id", "insurance_vertical", "state", vector_to_array("probability")[1].alias("stuck_probability"))


def claim_segments(master: DataFrame, *, k: int = 5) -> DataFrame:
    """Workflow segments of claims by steps, friction, resolution days and payout (k-means until the centres settle)."""
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    feats = master.select(
        "claim_id", number("ops_total_steps_count").alias("steps"), number("ops_cnt_action_required_status").alias("actions"),
        number("ops_cnt_doc_missing_status").alias("documents"), number("ops_time_to_latest_status").alias("resolution_days"),
        number("fin_total_payout_amount_usd").alias("paid_usd"), number("fin_has_completed_payout_flag").alias("paid")).persist()
    cols = feats.columns[1:]
    model = MLPipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        # ends when no centre moves by more than tol
        KMeans(k=k, seed=SEED, maxIter=2**31 - 1, tol=1e-6, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    feats.unpersist()
    return model.transform(feats).select("claim_id", "segment", *cols)


CANONICAL_CATEGORIES = tuple(c.lower() for c in ACTIVE_CATEGORIES) + TERMINAL_CATEGORIES
PROPER_NAMES = dict(zip(CANONICAL_CATEGORIES, (*ACTIVE_CATEGORIES, "Closed", "Declined", "Settled",
                                               "Withdrawn", "Invalid", "Duplicate Complaint")))


def canonical_category(col):
    """The category as one of the twelve canonical names, or NULL."""
    norm = F.regexp_replace(F.lower(F.trim(col)), r"\s+", " ")
    norm = (F.when(norm.startswith("action required"), F.lit("action required"))
            .when(norm == "duplicate", F.lit("duplicate complaint")).otherwise(norm))
    mapping = F.create_map(*[x for k, v in PROPER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return mapping[norm]


def label_training_rows(logs: DataFrame) -> DataFrame:
    """Labelled log rows as distinct (label text, canonical category) pairs with their row count.

    Labels repeat heavily, so training on distinct pairs weighted by their
    count fits the same model as training on every row, on far fewer rows.
    """
    return (logs.filter(F.col("CurrentStatusLabel").isNotNull())
            .select(F.col("CurrentStatusLabel").alias("text"),
                    canonical_category(F.col("CurrentStatusCategory")).alias("category"))
            .filter(F.col("category").isNotNull())
            .groupBy("text", "category").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def label_classifier_pipeline() -> MLPipeline:
    """Word and word-pair hashing features with IDF weights and a multinomial classifier."""
    return MLPipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(family="multinomial", maxIter=60, regParam=0.001, weightCol="weight"),
    ])


def fit_label_classifier(rows: DataFrame):
    """Fit the label classifier on labelled rows (columns ``text``, ``category``)."""
    return label_classifier_pipeline().fit(rows)


def classify_labels(model, labels: DataFrame) -> DataFrame:
    """Predicted canonical category and confidence for each distinct label text."""
    from pyspark.ml import PipelineModel
    indexer = model.stages[0]
    names = F.array(*[F.lit(x) for x in indexer.labels])
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(labels.select(F.col("text")))
    return scored.select(F.col("text").alias("status_label"),
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_category"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def status_label_classifier(logs: DataFrame) -> DataFrame:
    """Map every distinct status label, including foreign and annotated ones, to a category."""
    rows = label_training_rows(logs)
    model = fit_label_classifier(rows)
    labels = logs.filter(F.col("CurrentStatusLabel").isNotNull()).select(
        F.col("CurrentStatusLabel").alias("text")).distinct()
    return classify_labels(model, labels)
