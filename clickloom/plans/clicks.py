"""Match clicks to impressions: request id reconciliation, click delays, click rates and late-arriving labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import storage
from clickloom.concurrency import run_concurrently
from clickloom.functions import aliased_exprs
from clickloom.functions.times import in_partition_date, log_date
from clickloom.operators.examples import MISSING
from clickloom.operators.joins import Lookup
from clickloom.operators.ordering import with_running_totals
from clickloom.plans import inputs
from clickloom.sources.stored import BatchTable, StepJournal
from clickloom.sources.tables import read_table

DELAY_PERCENTILES = (50, 90, 99)


def request_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request ids with orphan clicks or duplicates, and the extra rows they cause through join fan-out."""
    impressions = read_table(spark, data_dir, "ad_impressions").selectExpr(
        "adrequestid", "FALSE AS is_click"
    )
    events = impressions.union(
        inputs.clicks(spark, data_dir).selectExpr("adrequestid", "TRUE AS is_click")
    ).dropna()
    counts = events.groupBy("adrequestid").agg(
        *aliased_exprs(
            impressions="count_if(NOT is_click)", clicks="count_if(is_click)"
        )
    )
    finding = """
        CASE WHEN impressions = 0 THEN 'orphan_click'
             WHEN impressions > 1 AND clicks > 1 THEN 'both_repeated'
             WHEN impressions > 1 THEN 'repeated_impression'
             WHEN clicks > 1 THEN 'repeated_click' END AS finding"""
    extra_rows = "impressions * greatest(clicks - 1, 0) AS extra_rows"
    return counts.selectExpr(
        "adrequestid", finding, "impressions", "clicks", extra_rows
    ).filter("finding IS NOT NULL")


def click_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of time to first click, and count clicked impressions with no same-day click."""
    clicks = (
        inputs.clicks(spark, data_dir)
        .dropna(subset="adrequestid")
        .select("adrequestid", "createdtime", log_date())
    )
    request_key = ["adrequestid"]
    request_day_key = ["adrequestid", "log_date"]
    first_clicks, daily_clicks = run_concurrently(
        spark,
        lambda: Lookup(
            clicks.groupBy(request_key).agg(
                *aliased_exprs(first_click="min(createdtime)")
            ),
            request_key,
        ),
        lambda: Lookup(
            clicks.groupBy(request_day_key).agg(*aliased_exprs(that_day="count(*)")),
            request_day_key,
        ),
    )
    impressions = read_table(spark, data_dir, "ad_impressions").select(
        "adrequestid", "createdtime", log_date()
    )
    clicked_impressions = daily_clicks.join(first_clicks.join(impressions, "inner"))
    delay_counts = clicked_impressions.groupBy(
        "log_date", *aliased_exprs(delay="try_subtract(first_click, createdtime)")
    ).agg(*aliased_exprs(n="count(*)", missed="count_if(that_day IS NULL)"))
    cumulative_counts = with_running_totals(
        delay_counts, ["log_date"], ["delay"], timed=F.expr("IF(delay IS NULL, 0, n)")
    )
    percentiles = {
        f"p{p}_ms": f"min(IF(100 * timed >= {p} * timed_total, delay, NULL))"
        for p in DELAY_PERCENTILES
    }
    return cumulative_counts.groupBy("log_date").agg(
        *aliased_exprs(
            clicked="sum(n)", missed_same_day="sum(missed)", timed="max(timed)"
        ),
        *aliased_exprs(negative="sum(IF(delay < 0, n, 0))", **percentiles),
    )


def click_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up examples, requests and click rates by advertiser, campaign, ad and creative; '*' marks a subtotal."""
    levels = ["adv", "camp", "adid", "creative"]
    totals = (
        inputs.load_labelled_examples(spark, data_dir)
        .fillna({"creative": MISSING})
        .rollup(*levels)
        .agg(
            *aliased_exprs(
                depth=f"{len(levels)} - bit_count(grouping_id())",
                examples="count(*)",
                clicks="sum(click)",
                requests="count(DISTINCT adrequestid)",
            )
        )
    )
    level_exprs = (f"coalesce({level}, '*') AS {level}" for level in levels)
    return totals.selectExpr(
        "depth",
        *level_exprs,
        "examples",
        "clicks",
        "requests",
        "clicks / examples AS click_rate",
    )


class LabelTable:
    """A label table upserted one partition date at a time; each batch writes only new or updated rows.

    A companion table stores each clicked request once, under the date of its first click.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.journal = StepJournal(spark, folder)
        request_schema = "adrequestid string, log_date date"
        self.clicked = BatchTable(spark, f"{folder}/clicked_requests", request_schema)
        self.labels = BatchTable(
            spark,
            f"{folder}/labels",
            f"line_id bigint, {request_schema}, clicked_on date",
        )

    def apply_day(self, day: date, impressions: DataFrame, clicks: DataFrame) -> None:
        """Upsert labels from the impressions and clicks in the ``day`` partition, unless it is already processed."""
        completed_days = self.journal.steps()
        if day.isoformat() in completed_days:
            return
        if completed_days and day.isoformat() < completed_days[-1]:
            raise ValueError(
                f"Days are applied in order, so {day} can't follow {completed_days[-1]}."
            )

        batch_id = day.toordinal()
        request_key = ["adrequestid"]
        day_impressions = impressions.filter(in_partition_date(day)).select(
            "line_id", "adrequestid", log_date()
        )
        day_clicks = clicks.filter(in_partition_date(day)).select(
            "adrequestid", log_date()
        )
        day_requests = day_clicks.union(
            day_impressions.selectExpr("adrequestid", "NULL")
        ).selectExpr("*", "TRUE AS is_today")
        prior_clicks = self.clicked.read(before=batch_id).selectExpr(
            *request_key, "log_date", "FALSE AS is_today"
        )
        # A day has as many requests as impressions, so restrict the lookup table to clicked requests.
        first_clicks = (
            day_requests.union(prior_clicks)
            .dropna(subset=request_key)
            .groupBy(request_key)
            .agg(
                *aliased_exprs(clicked_on="min(log_date)", is_today="bool_or(is_today)")
            )
        )
        click_lookup = Lookup(
            first_clicks.filter("is_today AND clicked_on IS NOT NULL").drop("is_today"),
            request_key,
        )
        is_new_click = f"clicked_on = DATE '{day}'"

        def upsert_labels() -> None:
            unclicked = (
                self.labels.read(before=batch_id)
                .filter("clicked_on IS NULL")
                .drop("clicked_on", "batch")
            )
            self.labels.write(
                click_lookup.join(day_impressions).unionByName(
                    click_lookup.join(unclicked, "inner", where=is_new_click)
                ),
                batch_id,
            )

        newly_clicked = click_lookup.table.filter(is_new_click).withColumnRenamed(
            "clicked_on", "log_date"
        )
        run_concurrently(
            self.spark,
            upsert_labels,
            lambda: self.clicked.write(newly_clicked, batch_id),
        )
        self.journal.record(day.isoformat())

    def read(self) -> DataFrame:
        """Return the labels as of the last completed day."""
        last_batch_id = max(
            (date.fromisoformat(day).toordinal() for day in self.journal.steps()),
            default=0,
        )
        return self.labels.latest(["line_id"], before=last_batch_id + 1).selectExpr(
            "line_id",
            "log_date",
            "IF(clicked_on <= log_date, 1, 0) AS click_at_load",
            "int(clicked_on IS NOT NULL) AS click",
            "IF(clicked_on > log_date, clicked_on, NULL) AS relabelled_on",
        )


def late_click_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return ``label_table``, resuming from the first unprocessed day."""
    table = LabelTable(
        spark,
        f"{storage.resolve_output_folder(spark, output_dir, 'labels')}/label_table",
    )
    impressions = read_table(spark, data_dir, "ad_impressions")
    clicks = inputs.clicks(spark, data_dir)
    for (day,) in sorted(
        impressions.select(log_date())
        .union(clicks.select(log_date()))
        .distinct()
        .collect()
    ):
        table.apply_day(day, impressions, clicks)
    return table.read()
