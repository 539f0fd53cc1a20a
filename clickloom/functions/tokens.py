"""Features and their tokens. A token has the form ``<feature>_<value>``, such as ``zip_07052``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature names supported by the ad server, in the order of their blocks in the vocabulary.
FEATURES = (
    "modeltype",
    "camp",
    "adid",
    "dev",
    "li",
    "ref",
    "br",
    "os",
    "zip",
    "city",
    "reg",
    "adv",
    "adf",
    "content",
    "zid",
    "html",
    "adSize",
    "dayofweek",
    "heading",
    "url",
    "hr",
    "minute",
    "day",
)
FEATURE_COLUMNS = tuple(feature.lower() for feature in FEATURES)

# Token for the model intercept, which applies to every example.
BIAS = "bias"


def tokens(features: Sequence[str] = FEATURES) -> Column:
    """Build an example's ``tokens`` array column, in feature order."""
    token_exprs = ", ".join(
        f"concat('{feature}_', `{feature.lower()}`)" for feature in features
    )
    return F.expr(f"array({token_exprs}) AS tokens")


def pooled_tokens() -> Column:
    """Append a creative token to ``tokens``, for a model pooled across all creatives."""
    return F.expr("array_append(tokens, concat('creative_', creative)) AS tokens")


def explode_tokens() -> Column:
    """Explode ``tokens`` into one row per ``token``.

    Examples always have tokens, so ``explode_outer`` gives the same result as ``explode``. It stops
    Spark from adding an empty-array filter, which would parse every payload again for each feature.
    """
    return F.explode_outer("tokens").alias("token")


def token_feature(token: str = "token") -> Column:
    """Return the feature name before a token's first ``_``, or null if there is no ``_``."""
    return F.expr(
        f"IF(contains({token}, '_'), substring_index({token}, '_', 1), NULL) AS feature"
    )


def token_value(token: str = "token") -> Column:
    """Return the value after a token's first ``_``, or null if there is no ``_``."""
    return F.expr(
        f"IF(contains({token}, '_'), substr({token}, instr({token}, '_') + 1), NULL) AS value"
    )


def feature_index(token: str = "token") -> Column:
    """Return the zero-based index of a token's feature in :data:`FEATURES`."""
    return F.expr(
        f"int(array_position(array{FEATURES}, substring_index({token}, '_', 1))) - 1 AS position"
    )


def contains_delimiter(text: str) -> Column:
    """Check whether the text contains a field or line delimiter used in the text files."""
    return F.col(text).rlike(r"[\t\r\n]")


def replace_delimiters(text: str) -> Column:
    """Replace each tab, carriage return and line feed with a space."""
    return F.translate(F.expr(text), "\t\r\n", "   ")
