"""A persistable MLlib model that predicts one-year mortality. `entries` is the output of `build_entry_features`."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.vectors import zero_flags, score_flags
from morbiscope.operators.population import FEMALE, MALE
from morbiscope.sources.workspace import materialize, scratch_folder

REGULARISATION = 0.001


def train_risk_model(entries: DataFrame, code_set: CodeSet) -> LogisticRegressionModel:
    """Fit a logistic regression of `died` on age, gender, category flags and the baseline score.

    One pseudo-observation per class with all-zero features provides Laplace smoothing, so any cohort yields a model.
    """
    spark = entries.sparkSession
    observed = entries.groupBy(
        F.col("died").cast("int").alias("label"), "age", "gender_concept_id", "flags"
    ).count()
    prior_columns = {
        "age": F.lit(0.0),
        "flags": zero_flags(code_set.category_ids),
        "count": F.lit(1),
    }
    prior = spark.range(2).toDF("label").withColumns(prior_columns)
    estimator = LogisticRegression(weightCol="count", regParam=REGULARISATION)
    with scratch_folder(spark, "risk") as scratch:
        patterns = materialize(
            observed.unionByName(prior, allowMissingColumns=True), scratch
        )
        return estimator.fit(
            patterns.withColumn("features", _build_feature_vector(code_set))
        )


def predict_risk(
    model: LogisticRegressionModel, entries: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Return (entry_id, risk) for each entry. The model must have been trained with the same code set."""
    predictions = model.transform(
        entries.withColumn("features", _build_feature_vector(code_set))
    )
    return predictions.select(
        "entry_id", vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _build_feature_vector(code_set: CodeSet) -> Column:
    gender_flags = [
        F.col("gender_concept_id").eqNullSafe(gender).cast("double")
        for gender in (FEMALE, MALE)
    ]
    scalar_features = F.array(
        "age", *gender_flags, score_flags("flags", code_set.weights())
    )
    return array_to_vector(
        F.concat(scalar_features, F.col("flags").cast("array<double>"))
    )
