"""Round-trip tests for the model and vocabulary text formats. All test data is synthetic."""

from sys import float_info

import pytest

from clickloom.plans import artifacts, registry
from clickloom.plans.artifacts_sql import RUN_ARTIFACT_AUDIT
from clickloom.sources import run_files
from tests import made_up
from tests.compare import assert_same_rows
from tests.files import lines_in
from tests.interruptions import stopped_at

MODELS_SCHEMA = "creative string, run_id string, token string, coeff double"


def test_parse_model_lines(spark):
    expected = {
        "cr_1#bias\t-1.5": ("1", "bias", -1.5),
        "cr_1#zip_00501\t0.0": ("1", "zip_00501", 0.0),
        "cr_1#ref_a_b#c\td \t+2E-3": ("1", "ref_a_b#c\td ", 0.002),
        "cr_\U0001f381#x\t5.": ("\U0001f381", "x", 5.0),
    }
    invalid = [
        "",
        "cr_1#bias  1",
        "cr_1\t1",
        "1#a\t1",
        *(f"cr_1#bias\t{coeff}" for coeff in ("nan", "1d", " 1", "1\n")),
    ]
    lines_df = spark.createDataFrame(
        [(text,) for text in [*expected, *invalid]], "line_text string"
    )
    valid_rows = run_files.parse_model_lines(lines_df).filter("is_valid").collect()
    assert {
        row.line_text: (row.creative, row.token, row.coeff) for row in valid_rows
    } == expected


def test_written_runs_can_be_archived_and_imported(spark, tmp_path):
    models = [
        ("7", "NEW", "bias", 0.1 + 0.2),
        ("7", "NEW", "adid_1", 5e-324),
        ("8", "NEW", "bias", -float_info.max),
    ]
    run_files.write_models(
        spark.createDataFrame(models, MODELS_SCHEMA), str(tmp_path / "runs"), "NEW"
    )
    vocabulary_df = spark.createDataFrame(
        [(0, "adid_1"), (1, "zip_00501")], "index long, token string"
    )
    run_files.write_vocabulary(vocabulary_df, str(tmp_path / "runs"), "NEW")
    made_up.write_files(
        tmp_path / "runs",
        [("lr_cr_7_OLD.txt", "cr_7#bias\t1"), ("lr_cr_7_OLD.txt", "cr_7#bias\t2")],
    )

    data_dir = str(tmp_path / "data")
    counts = artifacts.archive_run_files(spark, str(tmp_path / "runs"), data_dir)
    assert_same_rows(
        counts,
        [
            ("NEW", "model_lines", 2, 3),
            ("OLD", "model_lines", 1, 2),
            ("NEW", "vocab_lines", 1, 2),
        ],
    )
    imported_df = artifacts.import_model_files(spark, data_dir).select(
        "creative", "run_id", "token", "coeff"
    )
    assert_same_rows(imported_df, [*models, ("7", "OLD", "bias", 2.0)], tolerance=0)
    assert_same_rows(
        artifacts.import_vocabulary_files(spark, data_dir).select("index", "token"),
        vocabulary_df,
    )


def test_creative_ids_are_sanitized_in_output_paths(spark, tmp_path):
    creatives = ["../up", "a/b", "a-b", "a b", "", "%41", "x" * 500]
    models_df = spark.createDataFrame(
        [(creative, "RUN", "bias", 1.0) for creative in creatives], MODELS_SCHEMA
    )
    run_files.write_models(models_df, str(tmp_path), "RUN")
    files = list(tmp_path.glob("models_RUN/model=lr_cr_*_RUN/*.txt"))
    assert sorted(map(lines_in, files)) == sorted(
        [f"cr_{creative}#bias\t1.0"] for creative in creatives
    )


@pytest.mark.parametrize("run_id", ["", "..", "a/b", "a_b", "*"])
def test_rejects_invalid_run_ids(run_id):
    with pytest.raises(ValueError, match="A run id consists of"):
        run_files.run_folder("runs", "models", run_id)


def test_tsv_round_trip_is_lossless(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *made_up.EDGE_CASE_TEXTS,
                "\r\n",
                '"',
                "#not a comment",
                "\\",
                "\0",
                "y" * 200_000,
            ]
        )
    )
    run_files.write_tsv(
        spark.createDataFrame(rows, "index long, text string"), str(tmp_path / "tsv")
    )
    assert_same_rows(
        run_files.read_tsv(spark, str(tmp_path / "tsv"), "index long, text string"),
        rows,
    )


def test_interrupted_publish_keeps_serving_previous_models(spark, tmp_path):
    def publish(run_id: str, *creatives: str) -> None:
        lines = [
            line
            for name in creatives
            for line in made_up.make_model_lines(
                name, run_id, made_up.START, {"bias": 1}
            )
        ]
        data_dir = made_up.write_data_dir(tmp_path / run_id, model_lines=lines)
        registry.publish_current_models(spark, data_dir, str(tmp_path / "out"))

    def read_published() -> dict:
        folder = tmp_path / "out" / (tmp_path / "out/models_current.txt").read_text()
        return {file.parent.name: lines_in(file) for file in folder.glob("*/*.txt")}

    publish("A", "c1", "gone")
    initial = read_published()
    with stopped_at(run_files, "write_models", after=True):
        publish("B", "c1")
    assert (
        read_published()
        == initial
        == {
            "model=lr_cr_c1_A": ["cr_c1#bias\t1.0"],
            "model=lr_cr_gone_A": ["cr_gone#bias\t1.0"],
        }
    )
    for run_id in "BC":
        publish(run_id, "c1")
        assert list(read_published()) == [f"model=lr_cr_c1_{run_id}"]
