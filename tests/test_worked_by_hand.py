"""Check reports against hand-computed values on small synthetic datasets covering ties, nulls and boundaries."""

import math
from datetime import timedelta

import pytest

from clickloom.plans import (
    artifacts,
    clicks,
    evaluation,
    examples,
    features,
    scoring,
    serving,
)
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    HOUR,
    START,
    click,
    make_impression,
    make_model_lines,
    make_vocabulary_lines,
)

DAY = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)
HIGH = 1 / (1 + math.exp(-1))
LOW = 1 / (1 + math.exp(1))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, made_up.write_data_dir(tmp_path, **tables))


def make_logs(*rows: tuple[int, dict]) -> dict:
    """Build the impression and click logs from one ``(label, fields)`` pair per impression."""
    return {
        "ad_impressions": [
            make_impression(line_id, **fields)
            for line_id, (_, fields) in enumerate(rows)
        ],
        "ad_clicks": [
            click(f"r{line_id}") for line_id, (clicked, _) in enumerate(rows) if clicked
        ],
    }


def scored_traffic() -> dict:
    """Build input tables for five examples with logits 1, 0, 0, -1 and 0, and three without a model."""
    impressions = [
        (1, "c1", "High"),
        (1, "c1", "Even"),
        (0, "c1", "Even"),
        (0, "c1", "Low"),
        (0, "c2", "Low"),
        (1, "new", "Even"),
        (0, "new", "Other"),
        (0, None, "High"),
    ]
    models = make_model_lines(
        "c1", "R", START, {"bias": 0, "dev_High": 1, "dev_Low": -1}
    )
    tables = make_logs(
        *(
            (clicked, {"creative": creative, "devicename": dev})
            for clicked, creative, dev in impressions
        )
    )
    return tables | {
        "model_lines": models + make_model_lines("c2", "R", START, {"bias": 0})
    }


def test_threshold_sweep(run):
    threshold_ranges = [
        ("c1", 5, 25, (2, 0, 2, 0, 2 / 3)),
        ("c1", 30, 45, (2, 1, 1, 0, 0.8)),
        ("c1", 50, 70, (1, 2, 0, 1, 2 / 3)),
        ("c1", 75, 95, (0, 2, 0, 2, 0.0)),
        ("c2", 5, 45, (0, 0, 1, 0, 0.0)),
        ("c2", 50, 95, (0, 1, 0, 0, 0.0)),
    ]
    expected = [
        (creative, percent, *metrics, (creative, percent) in {("c1", 30), ("c2", 5)})
        for creative, min_percent, max_percent, metrics in threshold_ranges
        for percent in range(min_percent, max_percent + 1, 5)
    ]
    assert_same_rows(run(evaluation.threshold_sweep, **scored_traffic()), expected)


def test_score_decile_lift(run):
    expected = [
        (1, 1, 1, HIGH, 1.0, 2.5, 0.5),
        (3, 1, 1, 0.5, 1.0, 2.5, 1.0),
        (5, 1, 0, 0.5, 0.0, 0.0, 1.0),
        (7, 1, 0, 0.5, 0.0, 0.0, 1.0),
        (9, 1, 0, LOW, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(run(evaluation.score_decile_lift, **scored_traffic()), expected)


def test_best_creatives_per_segment(run):
    rankings = [
        ("High", 1, "c1", HIGH),
        ("High", 2, "c2", 0.5),
        ("Even", 1, "c1", 0.5),
        ("Even", 2, "c2", 0.5),
        ("Low", 1, "c2", 0.5),
        ("Low", 2, "c1", LOW),
        ("Other", 1, "c1", 0.5),
        ("Other", 2, "c2", 0.5),
    ]
    expected = [("7529", dev, "NO", *rest) for dev, *rest in rankings]
    assert_same_rows(
        run(scoring.best_creatives_per_segment, **scored_traffic()), expected
    )


def test_replay_creative_choice(run):
    """The matched examples have weights 1, 1.5, 1.5 and 2. The ad with a null ID has no creative with a model."""
    tables = scored_traffic()
    tables["ad_impressions"].append(make_impression(99, "new", adid=None))
    expected = [
        ("7529", 7, 6, 4, 3 / 6, 2.5 / 6, 36 / 9.5),
        ("null", 1, 0, 0, None, None, None),
    ]
    assert_same_rows(run(serving.replay_creative_choice, **tables), expected)


def test_serving_strategy_lift(run):
    """With one shared stratum, the estimate is the crude odds ratio.

    The variance of its logarithm is the sum of the reciprocal cell counts.
    """
    cell_counts = [(1, "", 3), (0, "", 1), (1, None, 1), (0, None, 2)]
    rows = [
        (clicked, {"modeltype": strategy})
        for clicked, strategy, count in cell_counts
        for _ in range(count)
    ]
    rows += [
        (0, {"modeltype": "", "zoneid": "alone"}),
        (1, {"modeltype": "lonely", "at": START + DAY}),
    ]
    margin = math.exp(1.96 * math.sqrt(1 / 3 + 1 + 1 + 1 / 2))
    expected = [
        ("7529", "", 5, 3, 4, 6.0, 6 / margin, 6 * margin),
        ("7529", "null", 3, 1, 3, 1 / 6, 1 / 6 / margin, margin / 6),
        ("7529", "lonely", 1, 1, 0, None, None, None),
    ]
    assert_same_rows(run(serving.serving_strategy_lift, **make_logs(*rows)), expected)


def test_champion_challenger(run):
    versions = [
        ("c1", "Z", START - DAY, 0),
        ("c1", "A", START, 1),
        ("tied", "A", START, 0),
        ("tied", "B", START, 0),
        ("idle", "A", START, 0),
        ("idle", "B", START, 5),
        ("single", "A", START, 0),
    ]
    lines = [
        line
        for *version, bias in versions
        for line in make_model_lines(*version, {"bias": bias})
    ]
    tables = make_logs(
        (1, {}),
        (0, {"at": START - MILLISECOND}),
        (0, {"createdtime": None}),
        (0, {"creative": "tied"}),
    )
    expected = [
        ("c1", "Z", "A", 1, math.log(2), -math.log(HIGH), "A"),
        ("tied", "A", "B", 1, math.log(2), math.log(2), "A"),
        ("idle", "A", "B", 0, None, None, "A"),
    ]
    assert_same_rows(
        run(evaluation.champion_challenger, **tables, model_lines=lines), expected
    )


def test_model_run_drift(run):
    lines = [
        *make_model_lines(
            "c1",
            "Z",
            START,
            {"bias": 1, "flips": 1, "stays": -2, "from_zero": 0, "gone": 2},
        ),
        *make_model_lines("c1", "BIASLESS", START + HOUR, {"stays": 9}),
        *make_model_lines(
            "c1",
            "A",
            START + DAY,
            {"bias": 0.5, "flips": -1, "stays": -2, "from_zero": -1, "new": 4},
        ),
        *make_model_lines("bare", "Z", START, {"bias": 1}),
        *make_model_lines("bare", "A", START, {"bias": 3}),
        *make_model_lines("single", "A", START, {"bias": 1}),
    ]
    expected = [
        ("c1", "A", "Z", -0.5, 1, 1, 3, 1, 5.0),
        ("bare", "Z", "A", -2.0, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(run(artifacts.model_run_drift, model_lines=lines), expected)


def test_run_artifact_audit(run):
    models = [
        *make_model_lines(
            "c1", "R", START, {"bias": 1, "dev_a": 1, "dev_b": 1}, "", "debris"
        ),
        *make_model_lines("c2", "R", START, {"dev_b": 1}),
    ]
    vocabularies = [
        *make_vocabulary_lines(
            "R", START, "0\tdev_a", "0\tdev_a", "3\tdev_B", "3\tdev_c", "*\tdev_b"
        ),
        *make_vocabulary_lines("V", START, "debris"),
    ]
    result = run(
        artifacts.run_artifact_audit, model_lines=models, vocab_lines=vocabularies
    )
    assert_same_rows(
        result, [("R", 2, 2, 1, 1, 1, 2, 2, 2, 1), ("V", 0, 0, 1, 0, 0, 0, 0, 0, 0)]
    )


def test_click_delay_profile(run):
    request_ids = ["early", "twice", "twice", "late", "untimed", "unclicked", None]
    ad_impressions = [
        make_impression(line_id, adrequestid=request_id)
        for line_id, request_id in enumerate(request_ids)
    ]
    ad_impressions.append(
        make_impression(9, at=START + DAY, adrequestid="early", createdtime=None)
    )
    ad_clicks = [
        click("early", START, createdtime=made_up.to_epoch_millis(START) - 5),
        click("twice", START + 100 * MILLISECOND),
        click("twice", START + DAY),
        click("late", START + DAY),
        click("untimed", createdtime=None),
        click(None),
    ]
    expected = [
        (START.date(), 5, 1, 4, 1, 100, 86_400_000, 86_400_000),
        (START.date() + DAY, 1, 1, 0, 0, None, None, None),
    ]
    assert_same_rows(
        run(
            clicks.click_delay_profile,
            ad_impressions=ad_impressions,
            ad_clicks=ad_clicks,
        ),
        expected,
    )


def test_click_rate_rollup(run):
    tables = make_logs(
        (1, {}),
        (0, {"creative": None, "adrequestid": "r0"}),
        (0, {"creative": "*", "adrequestid": None}),
    )
    subtotal_keys = [
        ("*", "*", "*"),
        ("2", "*", "*"),
        ("2", "1", "*"),
        ("2", "1", "7529"),
    ]
    expected = [
        *(
            (depth, *keys, "*", 3, 2, 1, 2 / 3)
            for depth, keys in enumerate(subtotal_keys)
        ),
        (4, "2", "1", "7529", "c1", 1, 1, 1, 1.0),
        (4, "2", "1", "7529", "null", 1, 1, 1, 1.0),
        (4, "2", "1", "7529", "*", 1, 0, 0, 0.0),
    ]
    assert_same_rows(run(clicks.click_rate_rollup, **tables), expected)


def test_daily_feature_drift(run):
    devices = [(0, "a"), (0, "a"), (0, "b"), (0, None), (1, "a"), (1, "A"), (3, "a")]
    rows = [
        (0, {"at": START + day * DAY, "devicename": device}) for day, device in devices
    ]
    result = run(features.daily_feature_drift, **make_logs(*rows))
    assert result.count() == 23
    expected = [("dev", 1, 2, 0.5, 0.5), ("day", 1, 1, 1.0, 1.0)]
    assert_same_rows(
        result.filter("distance > 0"), [(START.date() + DAY, *row) for row in expected]
    )


def correlated_features() -> dict:
    rows = [(1, "a", "x"), (1, "a", ""), (0, None, ""), (0, None, "")]
    return make_logs(
        *(
            (clicked, {"devicename": device, "browser": browser})
            for clicked, device, browser in rows
        )
    )


def test_feature_information_gain(run):
    label_entropy = math.log(2)
    entropy_given_browser = 3 / 4 * (math.log(3) - 2 / 3 * math.log(2))
    expected = [
        ("c1", "dev", 2, label_entropy, 0.0, label_entropy, 1),
        (
            "c1",
            "br",
            2,
            label_entropy,
            entropy_given_browser,
            label_entropy - entropy_given_browser,
            2,
        ),
        ("c1", "adSize", 1, label_entropy, label_entropy, 0.0, 3),
        ("c1", "adf", 1, label_entropy, label_entropy, 0.0, 4),
    ]
    assert_same_rows(
        run(features.feature_information_gain, **correlated_features()).filter(
            "rank <= 4"
        ),
        expected,
    )


def test_feature_redundancy(run):
    result = run(features.feature_redundancy, **correlated_features()).collect()
    device_entropy = math.log(2)
    browser_entropy = math.log(4) - 3 / 4 * math.log(3)
    expected = [
        ("dev", "br", 2, 3, 1, device_entropy / 2 / browser_entropy),
        (
            "br",
            "dev",
            2,
            3,
            1,
            (1.5 * device_entropy - browser_entropy) / device_entropy,
        ),
        ("os", "dev", 1, 2, 2, 1.0),
        ("os", "br", 1, 2, 1, 1.0),
        ("dev", "os", 2, 2, 0, None),
        ("br", "os", 2, 2, 0, None),
    ]
    assert len(result) == 506
    assert_same_rows(
        [row for row in result if {row.feature, row.other} <= {"dev", "br", "os"}],
        expected,
    )


def test_every_example_is_either_accepted_or_quarantined(spark, tmp_path):
    overrides = [
        {},
        {"city": None, "os": ""},
        {"os": None},
        {"exconfig": '{"pdata'},
        {"dsmetadata_v2": "[]"},
    ]
    overrides.append({"dsdata": None})
    data_dir = made_up.write_data_dir(
        tmp_path, **make_logs(*((0, fields) for fields in overrides))
    )
    quarantined_df = examples.quarantine_incomplete_examples(
        spark, data_dir, str(tmp_path)
    )
    assert_same_rows(
        quarantined_df, [(2, "c1", [], ["os"]), (3, "c1", ["exconfig"], ["li"])]
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted_examples")).select(
        "line_id", "creative", "city", "os"
    )
    assert_same_rows(
        accepted_df,
        [(0, "c1", "Alton", "Pear"), (1, "c1", "null", ""), (4, None, "Alton", "Pear")],
    )


def test_examples_preserve_number_formatting_and_use_first_content_item(run):
    payloads = {
        "dsmetadata_v2": '{"ZIP": {"mainDSrowID": 10977080.0}}',
        "dsdata": '[{"html": "a", "url": 1e3}, null]',
    }
    result = run(examples.labelled_examples, **make_logs((0, payloads)))
    assert result.select("maindsrowid", "html", "url", "heading").collect() == [
        ("10977080.0", "a", "1e3", "null")
    ]
