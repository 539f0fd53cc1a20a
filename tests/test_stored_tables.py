"""Tables persisted between runs support reruns, out-of-order updates and recovery from interruptions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from clickloom.operators.joins import Lookup
from clickloom.operators.stored_models import current_models
from clickloom.plans.clicks import late_click_relabel
from clickloom.plans.clicks_sql import LATE_CLICK_RELABEL
from clickloom.plans.vocabulary import extend_vocabulary
from clickloom.sources.stored import BatchTable, StepJournal
from tests import made_up
from tests.compare import assert_same_rows


def test_failed_journal_write_is_not_committed(spark, tmp_path):
    journal = StepJournal(spark, str(tmp_path))
    journal.append(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        journal.append(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert journal.latest().count() == 3
    assert (
        journal.append(spark.range(5)).count()
        == StepJournal(spark, str(tmp_path)).latest().count()
        == 5
    )


def test_writing_same_batch_id_overwrites_batch(spark, tmp_path):
    schema = "key string, value int, day int"
    table = BatchTable(spark, str(tmp_path), schema, ["day"])
    assert table.read().isEmpty()
    for batch_id, rows in [
        (0, [("a", 1, 1), ("b", 1, 2)]),
        (1, [("a", 2, 1)]),
        (1, [("a", 3, 1)]),
    ]:
        table.write(spark.createDataFrame(rows, schema), batch_id)
    assert_same_rows(table.latest(["key"]), [("a", 3, 1), ("b", 1, 2)])
    assert_same_rows(table.latest(["key"], before=1, partitions=[1, 7]), [("a", 1, 1)])


def test_daily_relabel_looks_up_only_clicked_requests(spark, tmp_path, monkeypatch):
    lookup_row_counts = []

    def lookup_spy(*args) -> Lookup:
        lookup = Lookup(*args)
        lookup_row_counts.append(lookup.rows)
        return lookup

    monkeypatch.setattr("clickloom.plans.clicks.Lookup", lookup_spy)
    tables = {
        "ad_impressions": [made_up.make_impression(i) for i in range(50)],
        "ad_clicks": [made_up.click("r1")],
    }
    labels_df = late_click_relabel(
        spark,
        made_up.write_data_dir(tmp_path / "data", **tables),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        labels_df.select("line_id", "click"), [(i, int(i == 1)) for i in range(50)]
    )
    assert lookup_row_counts == [1]
