"""Salt duplicate rows of hot document ids, which would otherwise hash to the same partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import Lookup
from clickloom.operators.ordering import with_row_number
from clickloom.storage import checkpoint

MAX_ROWS_PER_KEY = 16


def with_duplicate_salt(wrapped_df: DataFrame, content: Column | str) -> DataFrame:
    """Add a ``copy`` salt, so that at most :data:`MAX_ROWS_PER_KEY` rows share an id, ``content`` and ``copy``.

    For ids that exceed this limit, including the null id, rows with equal ``content`` are numbered from 0.
    For all other rows ``copy`` is null, so including it in a hash doesn't change the hash. Detecting hot
    keys reads only the id column, and only their rows are checkpointed and shuffled.
    """
    keyed_df = wrapped_df.withColumn("_id", F.xxhash64("row.doc_id"))
    hot_keys = Lookup(
        keyed_df.groupBy("_id")
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_KEY)
        .select("_id"),
        ["_id"],
    )
    if not hot_keys.rows:
        return wrapped_df.withColumn("copy", F.lit(None).cast("long"))

    # Checkpoint first so that row positions are stable across task retries.
    indexed_df = checkpoint(hot_keys.join(keyed_df, "semi")).withColumns(
        {"_content": F.xxhash64(content), "_position": F.monotonically_increasing_id()}
    )
    salted_df = with_row_number(
        indexed_df, ["_id", "_content"], ["_position"], "copy"
    ).select(*wrapped_df.columns, "copy")
    return salted_df.unionByName(
        hot_keys.join(keyed_df, "anti").drop("_id"), allowMissingColumns=True
    )
