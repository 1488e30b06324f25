"""Passenger manifest: quoted CSV exchange, profiling, validation, duplicates and a survival
model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.stats import histogram_uniform, stat_columns
from tessera.session import join_path, work_path
from tessera.sources import delimited, records
from tessera.sources.tables import passengers as read_passengers

SCHEMA = (
    "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
NUMERIC = ["age", "fare", "sibsp", "parch"]
FARE_BUCKETS = 40


def table(spark: SparkSession, folder: str) -> DataFrame:
    return read_passengers(spark, folder)


def passenger_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest written as quoted CSV with a header and loaded back with its schema."""
    path = work_path(spark, "passengers_csv")
    delimited.write_fields(table(spark, folder).select(*COLUMNS), path, header=True, mode="overwrite")
    return delimited.read_fields(spark, path, SCHEMA, header=True)


def passenger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """n, nulls, mean, variance, min, max and non-zero count of the numeric columns."""
    long = table(spark, folder).select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                for c in NUMERIC
            ])
        ).alias("_kv")
    ).select("_kv.column", "_kv.value")
    return long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias("n_null"), *stat_columns(F.col("value"))
    ).select("column", "n", "n_null", "mean", "variance", "min", "max", "n_nonzero")


def passenger_counts_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, labelled passengers, survivors and known survival rate per class and sex."""
    out = table(spark, folder).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("survived").alias("n_labelled"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
    )
    return out.withColumn(
        "survival_rate", F.try_divide(F.col("n_survived").cast("double"), F.col("n_labelled"))
    )


def passenger_fare_histogram(spark: SparkSession, folder: str, buckets: int = FARE_BUCKETS) -> DataFrame:
    """Equal-width fare buckets from the lowest to the highest fare."""
    return histogram_uniform(spark, table(spark, folder), "fare", buckets)


def invalid_conditions() -> dict[str, F.Column]:
    """Per column, the condition under which a non-null value breaks the data dictionary."""
    return {
        "pclass": ~F.col("pclass").isin(1, 2, 3),
        "sex": ~F.col("sex").isin("male", "female"),
        "survived": ~F.col("survived").isin(0, 1),
        "embarked": ~F.col("embarked").isin("C", "Q", "S"),
        "age": F.col("age") < 0,
        "fare": F.col("fare") < 0,
        "sibsp": F.col("sibsp") < 0,
        "parch": F.col("parch") < 0,
    }


def passenger_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: NULL values and non-null values that break the dictionary."""
    checks = invalid_conditions()
    src = table(spark, folder)
    aggs = []
    for c in COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        bad = checks.get(c)
        aggs.append(
            (F.count_if(F.col(c).isNotNull() & bad) if bad is not None else F.lit(0).cast("long")).alias(
                f"{c}__invalid"
            )
        )
    wide = src.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__null").cast("long").alias("n_null"),
                F.col(f"{c}__invalid").cast("long").alias("n_invalid"),
            )
            for c in COLUMNS
        ])
    )
    return wide.select(rows.alias("_r")).select("_r.*")


def invalid_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one invalid value, with the names of the offending columns."""
    flags = [F.when(F.col(c).isNotNull() & cond, F.lit(c)) for c, cond in invalid_conditions().items()]
    out = df.withColumn("invalid_columns", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return out.where(F.size("invalid_columns") > 0)


def quarantine_invalid(spark: SparkSession, folder: str, out: str) -> None:
    """Write rows breaking the dictionary to ``out/quarantine`` for review."""
    records.write_records(invalid_rows(table(spark, folder)), join_path(out, "quarantine"), mode="overwrite")


def passenger_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of rows equal in every column except the id (NULLs match NULLs)."""
    others = [c for c in COLUMNS if c != "passenger_id"]
    groups = table(spark, folder).groupBy(*others).agg(
        F.min("passenger_id").alias("first_id"),
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("passenger_id")).alias("ids"),
    )
    return groups.where(F.col("n") >= 2).select("first_id", "n", "ids")


def survival_pipeline():
    """Logistic regression on class, sex, age, family counts, fare and port.

    Missing ages and fares are imputed with the training median and flagged; a missing port is
    its own category. Nothing is dropped. Fitting is deterministic: the same rows give the same
    model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    imputer = Imputer(inputCols=["age", "fare"], outputCols=["age_f", "fare_f"], strategy="median")
    sex = StringIndexer(inputCol="sex", outputCol="sex_i", handleInvalid="keep")
    port = StringIndexer(inputCol="embarked_k", outputCol="port_i", handleInvalid="keep")
    cls = StringIndexer(inputCol="pclass_k", outputCol="class_i", handleInvalid="keep")
    onehot = OneHotEncoder(
        inputCols=["sex_i", "port_i", "class_i"], outputCols=["sex_v", "port_v", "class_v"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["sex_v", "port_v", "class_v", "age_f", "fare_log", "sibsp", "parch", "age_missing", "child"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[imputer, sex, port, cls, onehot, derived_features(), assembler, lr])


def derived_features():
    """A transformer adding ``fare_log`` and ``child`` after imputation."""
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(
        statement=(
            "SELECT *, ln(1 + greatest(fare_f, 0)) AS fare_log, "
            "CAST(age_f < 14 AS double) AS child FROM __THIS__"
        )
    )


def model_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "passenger_id", "survived",
        F.col("pclass").cast("string").alias("pclass_k"),
        F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"),
        F.coalesce(F.col("embarked"), F.lit("missing")).alias("embarked_k"),
        F.col("age").cast("double").alias("age"),
        F.col("fare").cast("double").alias("fare"),
        F.coalesce(F.col("sibsp"), F.lit(0)).cast("double").alias("sibsp"),
        F.coalesce(F.col("parch"), F.lit(0)).cast("double").alias("parch"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.col("survived").cast("double").alias("label"),
    )


def train_and_score(spark: SparkSession, df: DataFrame, model_path: str) -> DataFrame:
    """Fit on labelled rows, save the fitted pipeline to ``model_path`` and score every row."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    frame = model_frame(df)
    model = survival_pipeline().fit(frame.where(F.col("label").isNotNull()))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(frame)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "passenger_id",
        prob.alias("survival_prob"),
        (prob >= 0.5).cast("int").alias("survived_pred"),
    )


def passenger_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probability and prediction for every passenger, from a saved fitted model."""
    return train_and_score(spark, table(spark, folder), join_path(work_path(spark, "survival"), "model"))
