"""Closure propensity: which active accounts will settle or close soon.

For every account and month-end snapshot (latest published versions), the
label says whether the account shows a settled, closed or written-off
status on any of the next three month ends.  Features come from the
snapshot itself (balances, arrears status, account age and remaining term,
product codes) and from the account supplement (instalment, arrears amount,
days past due).  A logistic regression is trained with Spark ML on the
snapshots whose three-month outcome is already known and scores the active
accounts of the latest snapshot.  Everything is distributed: features are
built with joins and account-partitioned windows, and training aggregates
gradients across partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import columns as C
from loanbook.operators import snapshots as SN
from loanbook.sources.readers import TableFolder
from loanbook.sources.workspace import shared_root

# Statuses that end an account: settled (2), closed (10, 97, 98) and written off (99).
CLOSING_STATUSES = (2, 10, 97, 98, 99)

# Statuses of accounts that are still running: active (1) and in arrears (9).
ACTIVE_STATUSES = (1, 9)

# Month ends ahead within which a closure counts as positive.
HORIZON_MONTHS = 3

# Codes that get a feature each; any other code has none of them set.
ACCOUNT_TYPES = (10, 20, 30, 40)
FINANCE_TYPES = (0, 1, 2)

# Dates from this year on stand for a missing date.
NO_DATE_YEAR = 9999

FEATURES = (
    "capital", "balance_due", "interest", "arrears_flag", "age_months", "months_to_expiry",
    "open_date_known", "expiry_known", "instalment", "has_supplement",
    *(f"account_type_{code}" for code in ACCOUNT_TYPES), *(f"finance_type_{code}" for code in FINANCE_TYPES),
)


def account_snapshots(raw: DataFrame, supplement: DataFrame) -> DataFrame:
    """One row per account and month end with features and the closure label.

    Of the supplement only the instalment is used: it is delivered as of today,
    so arrears and days past due would tell the model what happened later.
    """
    latest = SN.latest_version_rows(raw)
    day, opened = (C.calendar_date(F.col(c), raw.schema[c].dataType) for c in ("enceladus_info_date", "efdcd121"))
    per_date = latest.groupBy("acnod121", day.alias("info_date")).agg(
        F.min("acstd121").alias("status"),
        F.max("capod121").cast("double").alias("capital"),
        F.max("baldd121").cast("double").alias("balance_due"),
        F.max("intod121").cast("double").alias("interest"),
        F.max(F.when(F.year(opened) < NO_DATE_YEAR, opened)).alias("open_date"),
        F.max(F.when(F.year("dtlid121") < NO_DATE_YEAR, F.to_date("dtlid121"))).alias("expiry_date"),
        F.max("actpd121").alias("account_type"),
        F.max("fintd121").alias("finance_type"),
    )
    supp = supplement.groupBy(F.col("DM9_ACCOUNT_NUMBER").alias("__key")).agg(
        F.max("DM9_INSTALMENT_AMOUNT").cast("double").alias("instalment"),
    )
    keyed = per_date.withColumn("__key", C.fixed_width_number(F.col("acnod121"), C.V2_ACCOUNT_NUMBER_WIDTH))
    joined = keyed.join(supp, "__key", "left")
    w = Window.partitionBy("acnod121").orderBy("info_date")
    closes = F.col("status").isin(*CLOSING_STATUSES)
    future = [F.lead(closes.cast("int"), k).over(w) for k in range(1, HORIZON_MONTHS + 1)]
    future_dates = [F.lead("info_date", k).over(w) for k in range(1, HORIZON_MONTHS + 1)]
    label = F.lit(0)
    for flag, when in zip(future, future_dates):
        in_window = when <= F.last_day(F.add_months(F.col("info_date"), HORIZON_MONTHS))
        label = F.greatest(label, F.when(in_window, flag).otherwise(F.lit(0)))
    return joined.select(
        "acnod121", "info_date", "status",
        label.cast("double").alias("label"),
        F.coalesce("capital", F.lit(0.0)).alias("capital"),
        F.coalesce("balance_due", F.lit(0.0)).alias("balance_due"),
        F.coalesce("interest", F.lit(0.0)).alias("interest"),
        (F.col("status") == 9).cast("double").alias("arrears_flag"),
        F.coalesce(F.months_between("info_date", "open_date"), F.lit(0.0)).alias("age_months"),
        F.coalesce(F.months_between("expiry_date", "info_date"), F.lit(0.0)).alias("months_to_expiry"),
        F.col("open_date").isNotNull().cast("double").alias("open_date_known"),
        F.col("expiry_date").isNotNull().cast("double").alias("expiry_known"),
        F.coalesce("instalment", F.lit(0.0)).alias("instalment"),
        F.col("instalment").isNotNull().cast("double").alias("has_supplement"),
        *[F.coalesce((F.col("account_type") == code).cast("double"), F.lit(0.0)).alias(f"account_type_{code}") for code in ACCOUNT_TYPES],
        *[F.coalesce((F.col("finance_type") == code).cast("double"), F.lit(0.0)).alias(f"finance_type_{code}") for code in FINANCE_TYPES],
    )


def _pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assemble, scale, model])


def last_snapshot_date(snapshots: DataFrame):
    """The latest snapshot date (one scalar)."""
    return snapshots.agg(F.max("info_date")).first()[0]


def labelled_history(snapshots: DataFrame, last_date) -> DataFrame:
    """Active-account snapshots whose full outcome window lies within the data."""
    horizon_end = F.last_day(F.add_months(F.col("info_date"), HORIZON_MONTHS))
    return snapshots.filter((horizon_end <= F.lit(last_date)) & F.col("status").isin(*ACTIVE_STATUSES))


def closure_probability(model: PipelineModel) -> Column:
    """The fitted model's closure probability as a built-in column expression.

    The scaled features and the logistic function are written out from the
    fitted means, deviations, coefficients and intercept, so scoring runs
    inside whole-stage code generation and no task closure holds the model
    (whose training summary refers to the session).  A feature with zero
    deviation scales to 0, as in ``StandardScaler``.
    """
    scaler, logistic = model.stages[1], model.stages[2]
    margin = F.lit(float(logistic.intercept))
    for name, mean, std, coef in zip(FEATURES, scaler.mean.toArray(), scaler.std.toArray(),
                                     logistic.coefficients.toArray()):
        if std > 0:
            margin = margin + F.lit(float(coef / std)) * (F.col(name) - F.lit(float(mean)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def closure_propensity(raw: DataFrame, supplement: DataFrame) -> DataFrame:
    """Scores for the active accounts of the latest snapshot date."""
    shared_root(raw.sparkSession)
    snapshots = account_snapshots(raw, supplement).checkpoint()  # read by the fit and the scoring
    last_date = last_snapshot_date(snapshots)
    model = _pipeline().fit(labelled_history(snapshots, last_date))
    current = snapshots.filter((F.col("info_date") == F.lit(last_date)) & F.col("status").isin(*ACTIVE_STATUSES))
    return current.select(
        "acnod121", F.col("info_date").alias("score_date"), F.col("status").cast("int").alias("acstd121"),
        closure_probability(model).alias("closure_probability"),
    )


def holdout_auc(raw: DataFrame, supplement: DataFrame, holdout_months: int = 4) -> float:
    """Area under ROC on the last ``holdout_months`` of labelled history.

    The model is trained only on earlier snapshots, as it would be in use.
    """
    snapshots = account_snapshots(raw, supplement)
    labelled = labelled_history(snapshots, last_snapshot_date(snapshots))
    cut = F.add_months(F.lit(last_snapshot_date(labelled)), -holdout_months)
    train, test = labelled.filter(F.col("info_date") <= cut), labelled.filter(F.col("info_date") > cut)
    model = _pipeline().fit(train)
    scored = test.select(closure_probability(model).alias("score"), "label")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score")
    return float(evaluator.evaluate(scored))


def closure_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Closure propensity of the active accounts of ``folder``'s latest snapshot."""
    t = TableFolder(folder)
    return closure_propensity(t.raw_accounts(spark), t.supplement(spark))
