"""Training, scoring and evaluation of the enrollment early-exit risk model."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    lit,
    make_date,
    rint,
    when,
    zeroifnull,
)

from rollbook.functions.dates import school_year_start, parse_date
from rollbook.model import ENROLLMENT, STUDENT
from rollbook.operators.skew import salted_join
from rollbook.sinks.store import Store
from rollbook.sources.tables import read_changes, read_current_records
from rollbook.workspace import stage

SCORES_TABLE = "exit-risk"
METRICS_TABLE = "exit-risk-quality"

# All features are known on the entry date, which prevents target leakage.
NUMERIC_FEATURES = ["age", "age_unknown", "entered_late", "entry_unknown"]
CATEGORICAL_FEATURES = ["district_id", "school_id"]

# Precision of the Gaussian prior that shrinks each weight towards zero, stabilizing estimates for small schools.
PRIOR_PRECISION = 8.0

# Risk scores are rounded to the nearest multiple of 1 / RISK_STEPS.
RISK_STEPS = 10_000


def enrollment_exit_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_year: str = "2024-2025",
    scored_year: str = "2025-2026",
) -> DataFrame:
    """Train an early-exit model on the profiles in `training_year` and score those in `scored_year`.

    The model is a logistic regression on age and late entry, plus additive district and school effects. The effects
    are stored as tables, so they scale to any number of schools. The model is saved to the store and reloaded for
    scoring. Evaluation metrics for the scored year are written to `exit-risk-quality`.
    """
    store = Store(spark, out_dir)
    students = read_current_records(spark, data_dir, STUDENT, ["date_of_birth"])
    fields = [
        "student_id",
        "school_year",
        "entry_date",
        "enrollment_status",
        *CATEGORICAL_FEATURES,
    ]
    enrollments = read_current_records(spark, data_dir, ENROLLMENT, fields)
    profiles = salted_join(
        enrollments,
        students,
        "student_id",
        like=read_changes(spark, data_dir, ENROLLMENT),
    )
    with store.transaction(afresh=True) as transaction:
        examples = stage(
            build_labeled_examples(
                profiles.filter(col("school_year").isin(training_year, scored_year))
            )
        )
        transaction.progress["model"] = f"models/exit-risk-{uuid.uuid4().hex[:12]}"
        model_path = store.path(transaction.progress["model"])
        is_training = col("school_year") == training_year
        train(examples.filter(is_training)).save(model_path)
        predictions = with_log_odds(PipelineModel.load(model_path), examples)
        for feature in CATEGORICAL_FEATURES:
            transaction.write(
                f"{SCORES_TABLE}-by-{feature}",
                estimate_category_effects(predictions.filter(is_training), feature),
            )
            predictions = salted_join(
                predictions,
                transaction.written(f"{SCORES_TABLE}-by-{feature}"),
                feature,
                "left",
                like=examples,
            )
            predictions = predictions.withColumn(
                "log_odds", col("log_odds") + zeroifnull("effect")
            ).drop("effect")
        risk = (rint(_exit_probability() * RISK_STEPS) / RISK_STEPS).alias("risk")
        scores = predictions.filter(col("school_year") == scored_year)
        transaction.write(
            SCORES_TABLE,
            scores.select("enrollment_id", "student_id", "left_early", risk),
        )
        transaction.write(METRICS_TABLE, quality(transaction.written(SCORES_TABLE)))
    return store.read(SCORES_TABLE)


def build_labeled_examples(profiles: DataFrame) -> DataFrame:
    """Build the label and features. Dates are relative to the school year so that features generalize across years."""
    term_start = make_date(school_year_start("school_year"), lit(9), lit(1))
    age = datediff(term_start, parse_date("date_of_birth")) / 365.25
    age = when(age.between(3, 22), age)
    entry_date = parse_date("entry_date")
    features = {
        "age": (age - 12) / 4,
        "age_unknown": age.isNull(),
        "entered_late": entry_date > term_start,
        "entry_unknown": entry_date.isNull(),
    }
    return profiles.select(
        "enrollment_id",
        "student_id",
        "school_year",
        col("enrollment_status").eqNullSafe("INACTIVE").alias("left_early"),
        *(
            zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
        *CATEGORICAL_FEATURES,
    )


def train(examples: DataFrame) -> PipelineModel:
    # Add one all-zero example per class so the model is defined even for an empty or single-class training set.
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS left_early", *(f"0D AS {name}" for name in NUMERIC_FEATURES)
    )
    training_data = (
        examples.select(*pseudo_examples.columns)
        .union(pseudo_examples)
        .selectExpr("*", "double(left_early) AS label")
    )
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features")
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / training_data.count(),
        standardization=False,
        maxIter=20,
    )
    return Pipeline(stages=[assembler, regression]).fit(training_data)


def with_log_odds(model: PipelineModel, examples: DataFrame) -> DataFrame:
    log_odds = vector_to_array(col("rawPrediction"))[1]
    return model.transform(examples).select(
        *examples.columns, log_odds.alias("log_odds")
    )


def _exit_probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def estimate_category_effects(examples: DataFrame, feature: str) -> DataFrame:
    """Estimate a regularized log-odds offset for each value of `feature` from observed minus predicted exits."""
    residual_sum = F.sum(col("left_early").cast("int") - _exit_probability())
    fisher_information = F.sum(_exit_probability() * (1 - _exit_probability()))
    return examples.groupBy(feature).agg(
        (residual_sum / (fisher_information + PRIOR_PRECISION)).alias("effect")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the Brier score, and the predicted and actual exit rates."""
    # Aggregate first so that the unpartitioned window processes only one row per rounded risk score.
    risk_bins = scores.groupBy("risk").agg(
        count_if("left_early").alias("left"),
        count_if(~col("left_early")).alias("stayed"),
    )
    risk_bins = risk_bins.withColumn(
        "stayed_through", F.sum("stayed").over(Window.orderBy("risk"))
    )
    return risk_bins.selectExpr(
        "coalesce(sum(left + stayed), 0) AS scored",
        "try_divide(sum(left * (stayed_through - stayed / 2)), double(sum(left)) * sum(stayed)) AS roc_auc",
        "sum(left * pow(1 - risk, 2) + stayed * pow(risk, 2)) / sum(left + stayed) AS brier_score",
        "sum(risk * (left + stayed)) / sum(left + stayed) AS predicted_rate",
        "sum(left) / sum(left + stayed) AS actual_rate",
    )
