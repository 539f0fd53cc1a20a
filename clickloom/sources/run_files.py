"""Read and write a training run's text files: models and vocabulary for the ad server, and the summary.

::

    models_<run>/model=lr_cr_<creative>_<run>/part-*.txt    cr_<creative>#<token> TAB <coefficient>
    tokens_<run>/part-*.txt                                 <index> TAB <token>
    summary_<run>/part-*.csv                                17 tab-separated columns

Executors write all of them through Spark's commit protocol. Models can also be exported as flat files,
``models/lr_cr_<creative>_<run>.txt``, and the readers support both layouts.
"""

import base64
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.functions.times import from_epoch_ms
from clickloom.functions.tokens import BIAS, replace_delimiters
from clickloom.operators.ordering import with_row_number
from clickloom.sources import named_files
from clickloom.sources.tables import source_path

# Schema of the summary file. Downstream readers depend on this column order.
SUMMARY_SCHEMA = """
    rowid string, train_dp bigint, train_non_click bigint, train_click bigint,
    test_dp bigint, test_non_click bigint, test_click bigint,
    train_roc double, roc double, accuracy double, recall double, precision double, f1 double,
    tp bigint, tn bigint, fp bigint, fn bigint"""
SUMMARY_FIELDS = [field.split()[0] for field in SUMMARY_SCHEMA.split(",")]

_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DECIMAL_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"


def new_run_id() -> str:
    """Generate a random run id of seven uppercase letters and digits."""
    return base64.b32encode(uuid.uuid4().bytes).decode()[:7]


def run_folder(output_dir: str, artifact_type: str, run_id: str) -> str:
    """Return the folder path for one of a run's artifacts. Writers only overwrite these per-run folders."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9.-]*", run_id):
        raise ValueError(
            f"A run id consists of letters, digits, '.' and '-', unlike {run_id!r}."
        )
    return f"{output_dir}/{artifact_type}_{run_id}"


def model_name() -> Column:
    """Build the name ``lr_cr_<creative>_<run>``. Ids that are not path-safe are sanitized and given a hash suffix."""

    def sanitize_id(column: str) -> str:
        sanitized = f"left(regexp_replace({column}, '[^A-Za-z0-9.-]', '-'), 64)"
        return f"IF({column} = {sanitized}, {column}, concat({sanitized}, '~', left(sha2({column}, 256), 32)))"

    return F.expr(
        f"concat('lr_cr_', {sanitize_id('creative')}, '_', {sanitize_id('run_id')}) AS model"
    )


def model_name_from_path() -> Column:
    """Extract the :func:`model_name` from ``file_path``, or an empty string for non-model files."""
    return F.regexp_extract(
        "file_path", r"[/=](lr_cr_[^/]*?)(?:/part-[^/]*)?\.txt\z", 1
    ).alias("model")


def format_models(models: DataFrame) -> DataFrame:
    """Add ``entry`` and ``line`` columns for each coefficient. ``coeff`` round-trips without loss of precision."""
    entries = models.withColumn(
        "entry", replace_delimiters("concat('cr_', creative, '#', token)")
    )
    return entries.withColumn("line", F.concat_ws("\t", "entry", "coeff"))


def write_models(
    models: DataFrame, output_dir: str, run_id: str, dynamic_overwrite: bool = False
) -> None:
    """Write ``(creative, run_id, token, coeff)`` rows as one file per creative: the bias, then sorted tokens.

    Overwrites all of ``models_<run id>``, or only these models' partitions if ``dynamic_overwrite`` is set.
    Each file is streamed from Spark's external sort, so a model does not need to fit in memory.
    """
    lines = format_models(models).select(
        model_name(), F.nullif("token", F.lit(BIAS)).alias("order"), "line"
    )
    by_model = lines.repartition(
        settings.shuffle_partitions(models.sparkSession), "model"
    )
    sorted_lines = by_model.sortWithinPartitions("model", "order").drop("order")
    writer = sorted_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    writer.partitionBy("model").text(run_folder(output_dir, "models", run_id))


def verify_model_files(models: DataFrame, output_dir: str, run_id: str) -> DataFrame:
    """Return ``is_written`` per ``creative``: true if it has exactly one file, with the expected size and checksum.

    Files that belong to other models produce a row with a null creative.
    """
    spark = models.sparkSession
    folder = run_folder(output_dir, "models", run_id)
    expected = (
        format_models(models)
        .groupBy(model_name(), "creative")
        .agg(
            F.expr(
                "array(1, sum(octet_length(line) + 1), sum(crc32(line))) AS expected"
            )
        )
    )
    by_file = read_lines(spark, folder, ignoreCorruptFiles=True).groupBy(
        "file_path", "file_size"
    )
    actual = (
        by_file.agg(F.expr("sum(crc32(line_text)) AS checksum"))
        .groupBy(model_name_from_path())
        .agg(F.expr("array(count(*), sum(file_size), sum(checksum)) AS found"))
    )
    return expected.join(actual, "model", "full").selectExpr(
        "creative", "expected <=> found AS is_written"
    )


def write_models_with_manifest(models: DataFrame, output_dir: str, run_id: str) -> None:
    """Write each model as a flat file that a server can open by name, then list the files in ``manifest_<run id>``.

    Files are named ``models/lr_cr_<creative>_<run id>.txt``. A creative id that is not 1 to 64 letters, digits
    and hyphens is replaced in the file name by '_' followed by its SHA-256 digest.
    """
    manifest_path = run_folder(output_dir, "manifest", run_id)
    safe_id = r"IF(creative RLIKE r'\A[A-Za-z0-9-]{1,64}\z', creative, concat('_', sha2(creative, 256)))"
    with_paths = models.withColumn(
        "path", F.expr(f"concat('models/lr_cr_', {safe_id}, '_{run_id}.txt')")
    )
    lines = format_models(with_paths).select(
        "path", F.nullif("token", F.lit(BIAS)).alias("order"), "line"
    )
    written_files = named_files.write_files(lines, output_dir).join(
        with_paths.filter(F.col("token") == BIAS), "path"
    )
    written_files.select("creative", "path", "line_count").write.mode(
        "overwrite"
    ).parquet(manifest_path)


def read_manifest(spark: SparkSession, output_dir: str, run_id: str) -> DataFrame:
    return spark.read.parquet(run_folder(output_dir, "manifest", run_id))


def write_vocabulary(vocabulary: DataFrame, output_dir: str, run_id: str) -> None:
    """Write ``(index, token)`` rows as text lines, sorted by index across the part files in file name order."""
    lines = vocabulary.select(
        "index", F.concat_ws("\t", "index", replace_delimiters("token")).alias("line")
    )
    lines.orderBy("index").select("line").write.mode("overwrite").text(
        run_folder(output_dir, "tokens", run_id)
    )


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Write TSV without a header, using RFC 4180 quoting so that values round-trip losslessly."""
    rows.write.options(**_TSV_OPTIONS).csv(folder)


def read_tsv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    # Use a random null sentinel; otherwise a quoted empty string would also be read as null.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**_TSV_OPTIONS, **options).csv(folder)


def write_summary(summary: DataFrame, output_dir: str, run_id: str) -> None:
    writer = (
        summary.selectExpr(*SUMMARY_FIELDS)
        .write.mode("overwrite")
        .options(**_TSV_OPTIONS)
    )
    writer.csv(run_folder(output_dir, "summary", run_id))


def read_summary(spark: SparkSession, output_dir: str, run_id: str) -> DataFrame:
    return read_tsv(spark, run_folder(output_dir, "summary", run_id), SUMMARY_SCHEMA)


def read_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Read the lines of all ``.txt`` files under a folder; ``position`` is the sort key within each file."""
    lines = spark.read.options(**options).text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.txt"
    )
    return lines.select(
        source_path(),
        F.expr("_metadata.file_size AS file_size"),
        F.expr(
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS row) AS position"
        ),
        F.expr("value AS line_text"),
        from_epoch_ms("unix_millis(_metadata.file_modification_time)").alias(
            "written_at"
        ),
    )


def read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all model files under a folder into the schema of the ``model_lines`` table."""
    return _numbered(
        read_lines(spark, folder), F.substring_index(model_name_from_path(), "_", -1)
    )


def read_vocabulary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all vocabulary files under a folder into the schema of the ``vocab_lines`` table."""
    return _numbered(
        read_lines(spark, folder),
        F.regexp_extract("file_path", r"/tokens_([^/]+)/[^/]+\z", 1),
    )


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """Split lines at the first '#' and last tab into ``creative``, ``token`` and ``coeff``, and add ``is_valid``."""
    split_lines = lines.selectExpr(
        "*",
        "substring_index(line_text, '#', 1) AS _head",
        r"substring_index(line_text, '\t', -1) AS _number",
    )
    parsed = split_lines.selectExpr(
        "*",
        "substr(_head, 4) AS creative",
        "substr(line_text, length(_head) + 2, length(line_text) - length(_head) - length(_number) - 2) AS token",
        f"IF(_number RLIKE r'{_DECIMAL_PATTERN}', try_cast(_number AS DOUBLE), NULL) AS coeff",
    )
    is_valid = "startswith(_head, 'cr_') AND creative != '' AND token != '' AND abs(coeff) < double('Infinity')"
    return parsed.withColumn("is_valid", F.expr(f"({is_valid}) <=> TRUE")).drop(
        "_head", "_number"
    )


def parse_vocabulary_lines(lines: DataFrame) -> DataFrame:
    """Split lines at the first tab into ``index`` and ``token``, and add ``is_valid``."""
    return lines.selectExpr(
        "*",
        r"try_cast(substring_index(line_text, '\t', 1) AS BIGINT) AS index",
        r"substr(line_text, instr(line_text, '\t') + 1) AS token",
        r"line_text RLIKE r'(?s)\A\d{1,18}\t.' AS is_valid",
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("NOT is_valid").select(
        "run_id", "file_path", "line_no", "line_text"
    )


def _numbered(lines: DataFrame, run_id: Column) -> DataFrame:
    run_lines = lines.withColumn("run_id", run_id).filter("run_id != ''")
    numbered = with_row_number(run_lines, ["file_path"], ["position"], "before")
    return numbered.selectExpr(
        "file_path", "before + 1 AS line_no", "line_text", "run_id", "written_at"
    )
