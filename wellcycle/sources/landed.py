"""Parsing and validation of untrusted per-well CSV files from external systems.

A files DataFrame has ``file_id``, ``file_path``, ``landed_at`` and ``csv_text``. Lines are validated individually, so
an invalid line is rejected with its line number and a reason while the rest of the file is still ingested. Files in a
folder can be arbitrarily large, so they are read in splits, with one row per ``line`` instead of ``csv_text``. Every
function that takes a files DataFrame accepts both forms.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcycle.functions.dates import ISO_DATE_PATTERN
from wellcycle.functions.names import parse_well_id_from_path
from wellcycle.functions.numeric import name_at
from wellcycle.schema import CSV_HEADER, FEATURES, ID_COLUMNS, double_fields_ddl
from wellcycle.scratch import materialize

LINES_PER_CHUNK = 256
REJECT_SCHEMA = (
    "file_id bigint, file_path string, line_no bigint, reason string, line string"
)

# Regex patterns for the CSV fields. Any field may be double-quoted.
TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
INTEGER_PATTERN = r"[+-]?+[0-9]++"
TIMESTAMP_PATTERN = rf"{ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
READING_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?+inf)?+"
)

BODY_EXPR = "trim(LEADING chr(0) FROM csv_text)"
HEADER_EXPR = rf"split({BODY_EXPR}, r'\r?\n', 2)[0]"
LINES_EXPR = rf"split(replace({BODY_EXPR}, '\r\n', '\n'), '\n')"
READINGS_EXPR = f"from_csv(rest[2], '{double_fields_ddl(FEATURES)}', map('positiveInf', 'inf', 'negativeInf', '-inf'))"
FILE_STATUS_EXPR = f"""CASE
    WHEN NOT endswith(file_path, '.csv') THEN 'not_csv'
    WHEN coalesce({BODY_EXPR}, '') = '' THEN 'empty'
    WHEN lower({HEADER_EXPR}) != '{",".join(CSV_HEADER).lower()}' THEN 'bad_header'
    ELSE 'accepted' END"""


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "convert_timezone('UTC', CAST(_metadata.file_modification_time AS timestamp_ntz)) AS landed_at",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as one row per line. Callers must preserve the row order."""
    return _with_file_metadata(
        spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Streaming version of ``read_files``. Each path is read only once, so a redelivered file needs a new path."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, lineSep="\n", maxFilesPerTrigger=files_per_batch
    )
    return _with_file_metadata(reader.text(folder))


def _with_line_offsets(files: DataFrame) -> DataFrame:
    """Add the zero-based line ``offset`` and the file's ``status`` to lines that were read in splits."""
    lines = materialize(
        files.withColumn("read_order", F.monotonically_increasing_id()), "landed-lines"
    )
    first_line = F.expr(
        r"concat(min_by(line, read_order), IF(count(*) > 1, '\n', '')) AS csv_text"
    )
    splits = lines.groupBy("file_id", "file_path", "split_start")
    splits = splits.agg(
        F.count("*").alias("n"), F.min("read_order").alias("first_read"), first_line
    )
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    shift = F.sum("n").over(file_window) - F.col("n") - F.col("first_read")
    status = F.first(F.expr(FILE_STATUS_EXPR)).over(file_window)
    splits = splits.select(
        "file_id", "split_start", shift.alias("shift"), status.alias("status")
    )
    return lines.join(splits, ["file_id", "split_start"]).selectExpr(
        "*", "read_order + shift AS offset"
    )


def _lines(files: DataFrame) -> DataFrame:
    """Return each ``line`` of the accepted files with its ``offset``, plus one empty line per rejected file."""
    file_columns = ("file_id", "file_path", "landed_at", "status")
    if "csv_text" in files.columns:
        explode_expr = f"posexplode(IF(status = 'accepted', {LINES_EXPR}, array(''))) AS (offset, line)"
        return files.selectExpr("*", f"{FILE_STATUS_EXPR} AS status").selectExpr(
            *file_columns, explode_expr
        )
    numbered_lines = _with_line_offsets(files).filter(
        "status = 'accepted' OR offset = 0"
    )
    return numbered_lines.selectExpr(
        *file_columns, "offset", "IF(status = 'accepted', line, '') AS line"
    )


def _line_error_expr() -> str:
    """Build the SQL for a ``line``'s error code, null if valid. Only invalid lines need more than one regex match."""
    index, time, reading = (
        f'(?:"{field}"|{field})'
        for field in (INTEGER_PATTERN, TIMESTAMP_PATTERN, READING_PATTERN)
    )
    fields = [
        rf'^(?!,|"",){TEXT_PATTERN},{TEXT_PATTERN},',
        f"{index},",
        f"{time}(?=,)",
        rf"(?:,{reading}){{{len(FEATURES)}}}+\z",
    ]
    uwi_matches, index_matches, time_matches, line_matches = (
        f"line RLIKE r'{''.join(fields[: i + 1])}'" for i in range(len(fields))
    )
    return rf"""CASE
        WHEN {line_matches} AND cycle_index IS NOT NULL AND start_time IS NOT NULL THEN NULL
        WHEN line NOT RLIKE r'^{TEXT_PATTERN}(?:,{TEXT_PATTERN}){{{len(CSV_HEADER) - 1}}}+\z' THEN 'wrong_field_count'
        WHEN NOT {uwi_matches} THEN 'empty_uwi'
        WHEN NOT {index_matches} OR cycle_index IS NULL THEN 'bad_cycle_index'
        WHEN NOT {time_matches} OR start_time IS NULL THEN 'bad_start_time'
        ELSE 'bad_feature' END"""


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line of each accepted file, plus one row with ``line_no`` 1 for every file.

    ``status`` is the file-level validation result. ``fault`` is the line-level error code, null for a valid line.
    """
    name_regex_args = f"line, r'^({TEXT_PATTERN}),({TEXT_PATTERN}),'"
    rest_expr = "replace(substring(line, length(uwi) + length(well_name) + 3), '\"')"
    return (
        _lines(files)
        .filter("offset = 0 OR line != ''")
        # Parsing costs far more than splitting into lines, so spread large files across partitions first.
        .repartition("file_id", F.expr(f"offset DIV {LINES_PER_CHUNK}"))
        .selectExpr(
            "*",
            f"regexp_extract({name_regex_args}, 1) AS uwi",
            f"regexp_extract({name_regex_args}, 2) AS well_name",
        )
        .selectExpr(
            "*", "offset + 1L AS line_no", f"split({rest_expr}, ',', 3) AS rest"
        )
        .selectExpr(
            "*",
            "try_cast(get(rest, 0) AS bigint) AS cycle_index",
            "try_cast(get(rest, 1) AS timestamp_ntz) AS start_time",
        )
        # Using a generator stops the optimizer from inlining the validation expression into downstream filters.
        .selectExpr(
            "*", f"explode(array(IF(offset = 0, NULL, {_line_error_expr()}))) AS fault"
        )
    )


def _unquote_expr(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""


def parse_valid_lines(files: DataFrame) -> DataFrame:
    """Parse the valid lines of accepted files into ``file_id``, ``line_no``, ``landed_at`` and the 81 cycle columns."""
    valid_lines = (
        validate_lines(files)
        .filter("offset > 0 AND fault IS NULL")
        .selectExpr("*", f"{READINGS_EXPR} AS readings")
    )
    return valid_lines.selectExpr(
        "file_id",
        "line_no",
        "landed_at",
        f"{_unquote_expr('uwi')} AS uwi",
        f"{_unquote_expr('well_name')} AS well_name",
        "cycle_index",
        "start_time",
        "readings.*",
    )


def rejects(files: DataFrame) -> DataFrame:
    """Return the lines and files that ``parse_valid_lines`` rejects, with a ``reason``. Files have a null ``line_no``."""
    rejected = validate_lines(files).filter("status != 'accepted' OR fault IS NOT NULL")
    return rejected.selectExpr(
        "file_id",
        "file_path",
        "nullif(line_no, 1) AS line_no",
        "coalesce(fault, status) AS reason",
        "nullif(line, '') AS line",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with the well ID from its path, its ``status``, and its valid and invalid line counts."""
    path_uwi = F.expr(parse_well_id_from_path("file_path")).alias("path_uwi")
    return (
        validate_lines(files)
        .groupBy("file_id", path_uwi, "status")
        .agg(
            F.expr("count_if(offset > 0 AND fault IS NULL) AS good_lines"),
            F.count("fault").alias("bad_lines"),
            F.expr("min(IF(fault IS NULL, NULL, line_no)) AS first_bad_line"),
        )
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Count CSV files by header feature and position, and flag whether the models expect the feature there."""
    if "csv_text" not in files.columns:
        files = (
            _with_line_offsets(files)
            .filter("offset = 0")
            .withColumnRenamed("line", "csv_text")
        )
    headers = (
        files.filter("endswith(file_path, '.csv')")
        .groupBy(F.expr(f"lower({HEADER_EXPR})").alias("header"))
        .count()
    )
    header_fields = headers.selectExpr(
        "count", "posexplode(split(header, ',')) AS (field, feature)"
    )
    features = header_fields.selectExpr(
        f"field - {len(ID_COLUMNS)} AS position", "feature", "count"
    ).filter("position >= 0")
    counts = features.groupBy("position", "feature").agg(
        F.sum("count").alias("n_files")
    )
    return counts.selectExpr(
        "*", f"feature <=> {name_at(FEATURES, 'position')} AS is_standard"
    )
