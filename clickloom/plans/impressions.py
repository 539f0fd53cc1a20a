"""Views of the loaded impressions: local time features, flattened payloads and the join with clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import payloads
from clickloom.functions.times import local_time
from clickloom.operators.joins import skewed_left_join
from clickloom.plans import inputs
from clickloom.sources.tables import read_table


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each impression's local time and its components; ``day`` is the day of the week (1 = Sunday)."""
    local_time_df = read_table(spark, data_dir, "ad_impressions").withColumn(
        "time", local_time()
    )
    return local_time_df.selectExpr(
        "line_id",
        "concat(CAST(time AS STRING), '.000') AS usertime",
        "hour(time) AS hr",
        "minute(time) AS minute",
        "dayofweek(CAST(time AS DATE)) AS day",
        "hour(time) * 60 + minute(time) AS userminute",
    )


def flatten_exchange_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each non-null ``exconfig`` into auction fields, which are null unless ``is_object``."""
    parsed_df = (
        inputs.impressions(spark, data_dir)
        .filter("exconfig IS NOT NULL")
        .withColumn("doc", payloads.auction())
    )
    return parsed_df.selectExpr(
        "line_id",
        "doc IS NOT NULL AS is_object",
        *_nested_field_exprs("doc.pdata.intent", payloads.INTENT_FIELDS),
        *_nested_field_exprs("doc.pdata", payloads.AUCTION_FIELDS),
    )


def flatten_store_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each non-null ``dsmetadata_v2`` into creative and store fields, which are null unless ``is_object``."""
    with_metadata_df = inputs.impressions(spark, data_dir).filter(
        "dsmetadata_v2 IS NOT NULL"
    )
    return with_metadata_df.withColumn("doc", payloads.placement()).selectExpr(
        "line_id",
        "doc IS NOT NULL AS is_object",
        *_nested_field_exprs("doc.ZIP", payloads.CREATIVE_FIELDS),
        *_nested_field_exprs("doc.ZIP.data", payloads.STORE_FIELDS, "data_"),
    )


def explode_creative_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each impression's content into one row per item; the item at ``position`` 0 is the one shown."""
    exploded_content = F.posexplode(payloads.parse_contents()).alias(
        "position", "content"
    )
    contents_df = inputs.impressions(spark, data_dir).select(
        "line_id", exploded_content
    )
    return contents_df.selectExpr(
        "line_id", "position", *_nested_field_exprs("content", payloads.CONTENT_FIELDS)
    )


def impression_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join impressions to clicks on the request ID.

    For ad hoc SQL, registers the logs as the temp views ``impressions`` and ``clicks``, and the result as
    ``impression_clicks``.
    """
    impressions_df = read_table(spark, data_dir, "ad_impressions")
    clicks_df = inputs.clicks(spark, data_dir)
    impression_columns = ["line_id", "adrequestid", "adid", "createdtime"]
    renamed_clicks_df = clicks_df.selectExpr(
        "adrequestid", "adrequestid AS click_req", "createdtime AS click_time"
    )
    joined_df = skewed_left_join(
        impressions_df.select(impression_columns),
        renamed_clicks_df,
        "adrequestid",
        "line_id",
    )
    impression_clicks_df = joined_df.selectExpr(
        *impression_columns,
        "click_req",
        "click_time",
        "int(click_req IS NOT NULL) AS click",
    )
    for view_name, df in {
        "impressions": impressions_df,
        "clicks": clicks_df,
        "impression_clicks": impression_clicks_df,
    }.items():
        df.createOrReplaceTempView(view_name)
    return impression_clicks_df


def _nested_field_exprs(
    parent: str, fields: tuple[str, ...], prefix: str = ""
) -> list[str]:
    return [f"{parent}.`{field}` AS `{prefix}{field.lower()}`" for field in fields]
