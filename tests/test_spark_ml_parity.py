"""Feature indices, vectors and metrics match those of the standard Spark ML stages and evaluators."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickloom.functions.tokens import FEATURE_COLUMNS
from clickloom.operators import evaluation
from clickloom.operators.vocabulary import nonzero_indices
from clickloom.plans.examples import labelled_examples
from clickloom.plans.vocabulary import feature_vector_export
from clickloom.storage import checkpoint
from tests import made_up
from tests.compare import assert_same_rows


def test_exported_vectors_match_spark_ml_pipeline(spark, tmp_path):
    impressions, clicks = made_up.generate_traffic(300, made_up.START, hours=30)
    data_dir = made_up.write_data_dir(
        tmp_path, ad_impressions=impressions, ad_clicks=clicks
    )
    indexed_cols, encoded_cols = (
        [f"{column}_{suffix}" for column in FEATURE_COLUMNS]
        for suffix in ("index", "hot")
    )
    stages = [
        StringIndexer(inputCols=list(FEATURE_COLUMNS), outputCols=indexed_cols),
        OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols, dropLast=False),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
    ]
    examples_df = checkpoint(labelled_examples(spark, data_dir))
    assembled_df = Pipeline(stages=stages).fit(examples_df).transform(examples_df)

    feature_vector_export(spark, data_dir, str(tmp_path))
    exported_df = spark.read.parquet(str(tmp_path / "feature_vectors"))
    assert_same_rows(
        exported_df.select("line_id", "features"),
        assembled_df.select("line_id", "features"),
    )


def test_nonzero_indices_of_sparse_and_dense_vectors(spark):
    dense = Vectors.dense(0, 1, 0, 1)
    sparse = Vectors.sparse(4, {1: 1, 2: 0, 3: 1})
    vectors_df = spark.createDataFrame([(dense,), (sparse,)], ["vector"])
    assert (
        vectors_df.select(nonzero_indices(F.col("vector"))).collect() == [([1, 3],)] * 2
    )


@pytest.mark.parametrize(
    "tp, tn, fp, fn",
    [
        (3, 10, 2, 5),
        (0, 7, 0, 3),
        (4, 0, 6, 0),
        (0, 5, 2, 0),
        (2, 0, 0, 3),
        (0, 0, 1, 1),
    ],
)
def test_classification_metrics_match_spark_ml_evaluators(spark, tp, tn, fp, fn):
    rows = [(1, 1.0)] * tp + [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn
    predictions_df = spark.createDataFrame(rows, "click int, prediction double")
    scored_df = predictions_df.selectExpr("*", "prediction AS logit", "1 AS copies")
    counts_df = scored_df.agg(*evaluation.confusion_counts())
    metrics = (
        evaluation.with_summary_metrics(counts_df)
        .select("*", *evaluation.class_metrics())
        .first()
    )

    assert metrics[:4] == (tp, tn, fp, fn)
    expected_roc = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="click"
    ).evaluate(scored_df)
    assert metrics.roc == pytest.approx(expected_roc)
    for column, metric in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_f1", "f1"),
    ]:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="click", metricName=metric
        )
        assert metrics[column] == pytest.approx(evaluator.evaluate(scored_df))


def test_ranked_auc_with_ties_and_sample_weights(spark):
    columns = [
        "hash(id) % 9 / 4D AS logit",
        "int(hash(id) % 9 + id % 13 > 8) AS click",
        "id % 3 + 1 AS copies",
    ]
    scored_df = spark.range(500).selectExpr(*columns)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="logit", labelCol="click", weightCol="copies", numBins=0
    )
    assert evaluation.ranking_metrics(scored_df, []).first().auc == pytest.approx(
        evaluator.evaluate(scored_df)
    )
