"""Test the co-trained classifier by its accuracy on documents whose labels are held out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.quality_classifier import (
    co_train,
    filter_by_quality,
    with_quality_scores,
)
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


def is_good(doc_id: int) -> bool:
    return doc_id % 5 > 0


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        make_document(
            i, (prose if is_good(i) else junk)(i, 40 + i % 7 * 30), f"source{i % 3}"
        )
        for i in range(800)
    ]
    return corpora.make_dataframe(spark, rows)


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for 60 documents, plus invalid ones: tied, null, out of range, or with no matching document."""
    invalid_labels = [(100, 0), (100, 1), (101, None), (102, 7), (None, 0), (5000, 0)]
    return spark.createDataFrame(
        [(i, int(is_good(i))) for i in range(60)] * 2 + invalid_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return co_train(docs, labels, exchanged=40, confidence=0.85)


def test_each_view_classifies_unlabelled_documents_accurately(docs, model):
    scored = with_quality_scores(docs, model).filter("doc_id >= 60").collect()
    for score_column in ("content_score", "metadata_score", "score"):
        assert (
            np.mean(
                [(row[score_column] >= 0.5) == is_good(row.doc_id) for row in scored]
            )
            > 0.97
        )
        assert np.mean([row[score_column] for row in scored]) == pytest.approx(
            0.8, abs=0.05
        )


def test_pseudo_label_count_is_bounded_for_both_views(model):
    assert all(100 < count < 250 for count in model.pseudo_labels.values())


def test_metadata_view_learns_unlabelled_source_from_content_view(spark):
    """The source 'new' has no labelled documents, so only the content view can detect that it is low quality."""
    rows = [make_document(i, prose(i, 80), "sound") for i in range(300)]
    rows += [
        make_document(i, prose(i, 80).upper(), "known" if i < 400 else "new")
        for i in range(300, 500)
    ]
    docs = corpora.make_dataframe(spark, rows)
    labels = spark.createDataFrame(
        [(i, int(i < 300)) for i in range(100, 400)], LABELS_SCHEMA
    )

    def score_new_source(rounds: int) -> float:
        scored = with_quality_scores(
            docs.filter("source = 'new'"), co_train(docs, labels, rounds=rounds)
        )
        return scored.agg(F.avg("metadata_score")).first()[0]

    assert score_new_source(rounds=1) < 0.05 < 0.3 < score_new_source(rounds=0)


def test_training_is_independent_of_partitioning(docs, labels, model):
    retrained = co_train(docs.repartition(3), labels, exchanged=40, confidence=0.85)
    assert retrained.combination == pytest.approx(model.combination)


def test_scores_and_filters_edge_case_documents(spark, model):
    rows = corpora.edge_case_documents()
    docs = corpora.make_dataframe(spark, rows)
    scored = with_quality_scores(docs, model)
    corpora.assert_preserves_columns(
        scored, docs, "content_score", "metadata_score", "score", "kept"
    )
    result = scored.collect()
    assert_same_rows([row[:5] for row in result], rows)
    assert all((0 < row.score <= 1) == bool(plain.words(row.text)) for row in result)
    assert all(row.kept for row in result if row.doc_id == 1100)

    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in filtered.collect()], [row[:5] for row in result if row.kept]
    )


@pytest.mark.parametrize(
    "known",
    [[], [(i, 1) for i in range(1, 100) if is_good(i)]],
    ids=["none", "only good"],
)
def test_keeps_all_documents_without_negative_labels(spark, docs, known):
    assert (
        filter_by_quality(
            docs, co_train(docs, spark.createDataFrame(known, LABELS_SCHEMA))
        ).count()
        == 800
    )
