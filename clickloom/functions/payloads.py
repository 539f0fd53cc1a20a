"""Parsers for the three JSON payloads that the ad server embeds as strings in every impression."""

from pyspark.sql import Column

from clickloom.functions.strict_json import (
    parse_first_object,
    parse_object,
    parse_objects,
    string_fields_ddl,
)

PAYLOAD_COLUMNS = ("exconfig", "dsdata", "dsmetadata_v2")

# Leaf fields of the three payloads, spelled as the ad server writes them.
INTENT_FIELDS = ("AD_SIZE", "DSP_KEY")
AUCTION_FIELDS = (
    "EXCHANGE_ID",
    "PUBLISHER_ID",
    "SOURCE_URL",
    "UNIVERSAL_SITE_ID",
    "CREATIVE_ID",
    "AUCTION_ID",
    "IO_NAME",
    "LI_NAME",
    "DSP_NAME",
    "vertical",
    "DEVICE_NAME",
)
CONTENT_FIELDS = (
    "heading",
    "tnc",
    "active",
    "HeadingText",
    "adSize",
    "language",
    "hero",
    "startdate",
    "locale",
    "url",
    "rowid",
    "offer",
    "enddate",
    "retailerLogo",
    "dayofweek",
    "Event",
    "html",
    "hourofday",
    "btn",
    "PersonalizationField",
)
CREATIVE_FIELDS = ("isCreativeDs", "mainDSrowID", "rowID")
STORE_FIELDS = ("store_id", "zipcode", "active", "id", "url", "rowid")

_AUCTION_DDL = f"intent: struct<{string_fields_ddl(INTENT_FIELDS)}>, {string_fields_ddl(AUCTION_FIELDS)}"
_PLACEMENT_DDL = f"{string_fields_ddl(CREATIVE_FIELDS)}, data: struct<{string_fields_ddl(STORE_FIELDS)}>"


def auction(*fields: str) -> Column:
    """Parse the auction details under ``pdata`` in ``exconfig``, optionally limited to ``fields``."""
    return parse_object(
        "exconfig", f"pdata: struct<{string_fields_ddl(fields) or _AUCTION_DDL}>"
    )


def parse_contents() -> Column:
    """Parse all content rows in ``dsdata``."""
    return parse_objects("dsdata", string_fields_ddl(CONTENT_FIELDS))


def parse_shown_content(*fields: str) -> Column:
    """Parse ``fields`` from the first content row, which is the one that was shown, ignoring later rows."""
    return parse_first_object("dsdata", string_fields_ddl(fields))


def placement(*fields: str) -> Column:
    """Parse the creative and the store matched to the viewer, under ``ZIP`` in ``dsmetadata_v2``."""
    return parse_object(
        "dsmetadata_v2", f"ZIP: struct<{string_fields_ddl(fields) or _PLACEMENT_DDL}>"
    )
