"""Test that streaming labelling shuffles tokens only for examples affected by a click."""

from clickloom import settings
from clickloom.operators.attribution import with_next_click_delay
from clickloom.streaming.labels import LabelBatch
from clickloom.streaming.models import OnlineModelUpdater
from tests.compare import assert_same_rows
from tests.made_up import START, to_epoch_millis
from tests.shuffles import shuffled_rows


def test_finalizing_labels_shuffles_only_corrected_examples(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    updater = OnlineModelUpdater(spark, str(tmp_path), stored=None)
    now = to_epoch_millis(START)
    labels = updater.join.labels
    initial_rows = [
        (i, f"r{i}", now, START.date(), "c1", ["dev_a"], None, True, False, 0)
        for i in (None, *range(50))
    ]
    corrected_rows = [
        (i, f"r{i}", now, START.date(), "c1", ["dev_a"], 5, False, True, 1)
        for i in (None, 7)
    ]
    for batch_id, changes in enumerate([initial_rows, corrected_rows]):
        labels.write(spark.createDataFrame(changes, labels.schema), batch_id)

    finalized_df = updater._settled_examples(
        LabelBatch(1, labels.read().filter("batch = 1"), now, now, now), now, now + 1
    )
    assert_same_rows(
        finalized_df,
        [(i, "c1", now, ["dev_a"], int(i in (None, 7)), 1) for i in (None, *range(50))],
    )
    assert 0 < shuffled_rows(finalized_df, "tokens") <= 4


def test_join_with_large_click_table_does_not_shuffle_unclicked_impressions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.LOOKUP_BYTES, 500)
    events = [(f"r{i}" if i else None, i, [f"ref_{i}"]) for i in range(200)]
    impressions_df = spark.createDataFrame(
        events, "adrequestid string, createdtime long, tokens array<string>"
    )
    clicks_df = impressions_df.filter("createdtime % 10 = 0").selectExpr(
        "adrequestid", "createdtime + 3 AS createdtime"
    )
    delays_df = with_next_click_delay(impressions_df, clicks_df, within_ms=10)
    assert_same_rows(
        delays_df,
        [(*event, 3 if event[0] and event[1] % 10 == 0 else None) for event in events],
    )
    assert shuffled_rows(delays_df, "tokens") == 19
