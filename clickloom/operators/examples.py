"""Build training examples from impressions: 23 categorical features, a creative and a click label.

The ``copies`` column is a frequency weight: the number of identical rows an example represents. Counting
and fitting both apply this weight, so repeated clicks don't require duplicating rows.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import payloads
from clickloom.functions.strict_json import with_pushdown_barrier
from clickloom.functions.times import local_time
from clickloom.functions.tokens import FEATURE_COLUMNS, FEATURES
from clickloom.operators.joins import Lookup

# SQL expression for each feature, based on a log field, a JSON payload field or the viewer's local time.
FEATURE_SOURCES = {
    "modeltype": "modeltype",
    "camp": "campaignid",
    "adid": "adid",
    "dev": "devicename",
    "li": "auction.pdata.LI_NAME",
    "ref": "nullif(referer, '')",
    "br": "browser",
    "os": "os",
    "zip": "zipcode",
    "city": "city",
    "reg": "region",
    "adv": "advertiserid",
    "adf": "adformatid",
    "content": "contenthash",
    "zid": "zoneid",
    "html": "shown.html",
    "adsize": "shown.adSize",
    "dayofweek": "shown.dayofweek",
    "heading": "shown.heading",
    "url": "shown.url",
    "hr": "hour(local_time)",
    "minute": "minute(local_time)",
    "day": "dayofweek(CAST(local_time AS DATE))",
}

# Fill values for missing features: Wednesday 21:47 for time features, 'null' for the rest.
MISSING = "null"
MISSING_TIME = {"hr": "21", "minute": "47", "day": "4"}

# Features that are often missing from valid records. A null in any other feature suggests a malformed record.
OPTIONAL_FEATURES = ("modeltype", "ref", "zip", "city", "reg", "hr", "minute", "day")
REQUIRED_FEATURES = tuple(
    feature for feature in FEATURES if feature not in OPTIONAL_FEATURES
)

OnIncomplete = Literal["fill", "skip", "fail"]


def has_payloads() -> Column:
    """Return a predicate that checks an impression has all three JSON payloads required for an example."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in payloads.PAYLOAD_COLUMNS)
    )


def identify_creatives(impressions: DataFrame) -> DataFrame:
    """Add the ``creative`` that each impression showed and the ``rowid`` of its store; both can be null."""
    parsed = impressions.withColumn(
        "placement", with_pushdown_barrier(payloads.placement("mainDSrowID", "rowID"))
    )
    id_exprs = ["placement.ZIP.mainDSrowID AS creative", "placement.ZIP.rowID AS rowid"]
    return parsed.selectExpr("* EXCEPT (placement)", *id_exprs)


def extract_features(impressions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each impression's ids, ``extra_columns`` and features, without filling nulls."""
    parsed = identify_creatives(impressions).withColumns(
        {
            "auction": payloads.auction("LI_NAME"),
            "shown": payloads.parse_shown_content(
                "html", "adSize", "dayofweek", "heading", "url"
            ),
            "local_time": local_time(),
        }
    )
    id_columns = [
        "line_id",
        "log_hour",
        "creative",
        "rowid",
        "adrequestid",
        "createdtime",
    ]
    feature_exprs = (
        f"CAST({FEATURE_SOURCES[column]} AS STRING) AS `{column}`"
        for column in FEATURE_COLUMNS
    )
    return parsed.selectExpr(
        *id_columns, *extra_columns, *feature_exprs, "1L AS copies"
    )


def fill_features(
    examples: DataFrame, on_incomplete: OnIncomplete = "fill"
) -> DataFrame:
    """Fill null features. ``on_incomplete`` sets whether to fill, skip or fail on rows missing a required feature."""
    is_complete = F.expr(
        " AND ".join(
            f"`{feature.lower()}` IS NOT NULL" for feature in REQUIRED_FEATURES
        )
    )
    if on_incomplete == "skip":
        examples = examples.filter(is_complete)
    elif on_incomplete == "fail":
        error_message = F.format_string(
            "An example of request %s lacks a required feature.", "adrequestid"
        )
        examples = examples.filter(F.assert_true(is_complete, error_message).isNull())
    elif on_incomplete != "fill":
        raise ValueError(
            f"Choose one of {get_args(OnIncomplete)} for incomplete examples, not {on_incomplete!r}."
        )
    return examples.fillna(dict.fromkeys(FEATURE_COLUMNS, MISSING) | MISSING_TIME)


def build_examples(impressions: DataFrame) -> DataFrame:
    """Build one unlabelled example per impression with all payloads, keyed by ``line_id``. Supports streaming."""
    return fill_features(extract_features(impressions.filter(has_payloads())))


def label_examples(
    examples: DataFrame,
    clicks: DataFrame,
    copy_per_click: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the ``click`` label: 1 if any click matches the row's request id, else 0.

    With ``copy_per_click``, a row that matches k clicks has ``copies`` set to k. Clicks are always
    aggregated to one row per request before the join. If the examples' ``source`` table is given,
    skewed join keys are detected by scanning only its request id column.
    """
    click_counts = (
        clicks.filter(F.col("adrequestid").isNotNull())
        .groupBy("adrequestid")
        .agg(F.count("*").alias("_clicks"))
    )
    joined = Lookup(click_counts, ["adrequestid"]).join(examples, keys_like=source)
    labelled = joined.withColumn("click", F.col("_clicks").isNotNull().cast("int"))
    if copy_per_click:
        labelled = labelled.withColumn("copies", F.coalesce("_clicks", "copies"))
    return labelled.drop("_clicks")


def expand_copies(examples: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Explode each example into ``copies`` rows. Chunking bounds array size, even with millions of clicks per request."""
    chunks = examples.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(chunk_size)))
    )
    num_repeats = F.least(F.col("copies") - F.col("_from"), F.lit(chunk_size)).cast(
        "int"
    )
    return chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), num_repeats))
    ).drop("_from", "_copy", "copies")


def count_copies(condition: str) -> str:
    """Return a SQL aggregate that counts the examples matching ``condition``, weighted by ``copies``."""
    return f"sum(IF({condition}, copies, 0))"
