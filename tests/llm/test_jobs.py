"""Test the corpus jobs and pipeline on sample tables, edge cases and empty input."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickloom import cli
from clickloom.llm import jobs, jobs_sql, quality_classifier
from clickloom.llm.documents import read
from tests.compare import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import make_document, junk, prose
from tests.llm.test_tokens import WORD_LEVEL, reference_token_ids

TABLES = ("documents", "labels", "pages", "embeddings")
JOBS = list(cli.jobs([jobs]).values())


@pytest.fixture(scope="module")
def no_rows_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-rows")
    for table in TABLES:
        read(spark, sample_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
        (jobs.rule_verdicts, jobs_sql.RULE_METRICS_SQL),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
    ],
    ids=["passages", "rules", "urls"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(statement)
    assert_same_rows(
        job(spark, sample_dir).select(expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_output(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


def test_held_out_accuracy_of_both_quality_filters(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = quality_classifier.co_train(docs, labels.filter("doc_id % 2 = 0"))
    rule_predictions = jobs.rule_verdicts(spark, data_dir).filter("n_words >= 50")
    for predictions in (
        quality_classifier.with_quality_scores(docs, model),
        rule_predictions,
    ):
        held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        assert held_out.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.98


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = prose(-1, 60)
    rows = [
        *(make_document(i, prose(i, 90 + i), f"source{i % 3}") for i in range(10, 130)),
        *(make_document(i, junk(i, 100)) for i in range(200, 240)),
        *(
            make_document(i, prose(12, 102).lower() if i % 2 else prose(11, 101))
            for i in range(300, 310)
        ),
        *(make_document(i, f"{prose(i, 88)}\n{passage}") for i in range(400, 405)),
        make_document(500, f"{prose(20, 110)}\n{prose(31, 121)}"),
        *corpora.edge_case_documents(),
    ]
    docs = corpora.make_dataframe(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = [(i, int(i < 200)) for i in (*range(10, 80), *range(200, 225))]
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, deduplicated, cleaned, mixed = (
        [row[:5] for row in df.collect()] for df in stage_outputs
    )

    accepted_ids = {row[0] for row in filtered}
    assert accepted_ids >= {
        *range(10, 130),
        *range(300, 310, 2),
        *range(400, 405),
        500,
        1100,
    }
    assert not accepted_ids & {*range(200, 240), 1000, 1001, 1002}
    assert_same_rows(
        deduplicated,
        {
            row
            for row, group in zip(filtered, plain.simhash_groups(filtered))
            if group[0] == group[2]
        },
    )
    expected_words = [
        (doc_id, words)
        for doc_id, _, _, words in plain.remove_duplicate_spans(deduplicated)
        if words
    ]
    assert_same_rows(
        [(doc_id, plain.words(text)) for doc_id, text, *_ in cleaned], expected_words
    )
    assert len(cleaned) < len(deduplicated) and all(
        n_chars == len(text) for _, text, _, _, n_chars in cleaned
    )
    assert set(mixed) <= set(cleaned) and set(Counter(mixed).values()) == {1, 2}
    packed = [(row.doc_id, row.doc_tokens) for row in chunks if row.start == 0]
    assert_same_rows(
        packed,
        [
            (doc_id, len(reference_token_ids(WORD_LEVEL, text)) + 1)
            for doc_id, text, *_ in mixed
        ],
    )
