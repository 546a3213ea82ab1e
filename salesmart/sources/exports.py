"""Land and read the source system's CSV order exports, and convert facts back to the export layout.

Spark's CSV source cannot preserve quoted line breaks when records end in a mix of LF and CRLF, and
it fails on very wide records. Exports are therefore parsed into records and fields with column
expressions, in the task that reads them. Large files are read line by line and split across tasks.
Only small files and files with quoted line breaks are read whole, and must fit in a task's memory.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parsing import OUTER_WHITESPACE_PATTERN
from salesmart.model.star import Star
from salesmart.schemas import ORDER_COLUMNS, RAW_ORDERS, SOURCE_FILE
from salesmart.session import materialize, read_with_listing_limit
from salesmart.sources.files import (
    Folder,
    write_file_atomically,
    get_executor_file_system,
)

# The header that the source system writes, spaces included, in staging column order.
SOURCE_HEADER = (
    "OrderID ",
    " order_date",
    "Customer_Key",
    "Product_Key ",
    "Rep",
    "qty",
    "unit_price ",
    "net_amount",
)
# Maps trimmed, lowercase header names to staging columns.
HEADER_TO_COLUMN = {
    **{
        name.strip().lower(): column
        for name, column in zip(SOURCE_HEADER, ORDER_COLUMNS)
    },
    **{column: column for column in ORDER_COLUMNS},
}

# A field is an optional quoted part followed by anything up to a comma or line ending. A record
# cannot start at a line ending or the byte-order mark, so those and empty lines are skipped.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z|\A\uFEFF){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Matches a line with no unclosed quote, meaning its record does not continue on the next line.
_COMPLETE_FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,]*+'
_COMPLETE_LINE_PATTERN = (
    rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
)

# Files up to this size are read whole, which takes one pass instead of three.
_SMALL_FILE_BYTES = 4 * 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark ignores names starting with '_' or '.', infers a codec from the suffix, and mishandles colons
# and glob characters. Such names are escaped on landing and unescaped on read.
_GLOB_CHARS = r"*?\[\]{}\\"
_SAFE_NAME_PATTERN = re.compile(rf"(?![_.])[^/:{_GLOB_CHARS}]+\.csv", re.IGNORECASE)
_ESCAPED_NAME_PATTERN = r"(?s)\Aname=(.*)\.escaped\z"


def _escape_file_name(name: str) -> str:
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    escaped = re.sub(
        f"[%+/:{_GLOB_CHARS}]", lambda match: quote(match[0], safe=""), name
    )
    return f"name={escaped}.escaped"


def _source_file_name() -> Column:
    """Return the original name of a record's source file. Spark reports names URL-encoded."""
    encoded_name = F.col("_metadata.file_name")
    stored_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return (
        F.when(
            encoded_name.endswith(".csv") & ~encoded_name.contains("%"), encoded_name
        )
        .when(
            stored_name.rlike(_ESCAPED_NAME_PATTERN),
            F.url_decode(F.regexp_extract(stored_name, _ESCAPED_NAME_PATTERN, 1)),
        )
        .otherwise(stored_name)
        .alias(SOURCE_FILE)
    )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = get_executor_file_system(uri)
    for batch in batches:
        for name, text in zip(batch["file_name"], batch["csv_text"]):
            write_file_atomically(
                file_system, folder, _escape_file_name(name.as_py()), text.as_buffer()
            )
        yield batch.select(["file_name"])


def land_files(files_df: DataFrame, folder: str) -> int:
    """Write each `csv_text` to `folder` as `file_name` on the executors and return the file count.

    Writes are atomic and idempotent, so task retries and streaming readers are safe. The job fails
    if a file with the same name but different content already exists.
    """
    landing_folder = Folder(files_df.sparkSession, folder)
    landing_folder.make()
    contents_df = files_df.select("file_name", "csv_text")
    return contents_df.mapInArrow(
        partial(_write_files, landing_folder.uri), "file_name string"
    ).count()


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records have none and use a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _value(field: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field))


def _parse_whole_files(
    files_df: DataFrame, get_positions: Callable[[Column], Column]
) -> DataFrame:
    """Parse whole files into rows of file name, `positions` and `record`, skipping each header."""
    header = F.regexp_extract("value", _RECORD_PATTERN, 0)
    contents_df = files_df.select(
        _source_file_name(), get_positions(header).alias("positions"), "value"
    )
    indexed_records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)
    )
    records_df = contents_df.select(
        "*", indexed_records.alias("number", "record")
    ).where("number > 0")
    return records_df.select(SOURCE_FILE, "positions", "record")


def _read_text(spark: SparkSession, source: str | list[str], **options) -> DataFrame:
    """Read a folder or a list of files as text, returning `value` and `_metadata`."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.text(source, **options).select("value", "_metadata")

    return (
        read(spark) if isinstance(source, str) else read_with_listing_limit(spark, read)
    )


def _is_large_file() -> Column:
    return F.col("_metadata.file_size") > _SMALL_FILE_BYTES


def _read_large_file_lines(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Return the `path`, file name, `block` and `record` of each non-empty line in large files."""
    lines_df = _read_text(spark, source, lineSep="\n").where(_is_large_file())
    return lines_df.where(~F.col("value").isin("", "\r")).select(
        F.col("_metadata.file_path").alias("path"),
        _source_file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("record"),
    )


def _find_line_delimited_headers(lines_df: DataFrame) -> DataFrame:
    """Return the `path`, file name and `header` of each file with one complete record per line."""
    record = F.col("record")
    return (
        lines_df.withColumn("number", F.monotonically_increasing_id())
        .groupBy("path", SOURCE_FILE)
        .agg(
            F.min_by(record, F.struct("block", "number")).alias("header"),
            F.every(~record.contains('"') | record.rlike(_COMPLETE_LINE_PATTERN)).alias(
                "closed"
            ),
        )
        .where("closed")
        .drop("closed")
    )


def _parse_line_records(
    lines_df: DataFrame,
    headers_df: DataFrame,
    get_positions: Callable[[Column], Column],
) -> DataFrame:
    """Like `_parse_whole_files`, but parse the lines of the files listed in `headers_df`."""
    files_df = headers_df.withColumn("positions", get_positions(F.col("header")))
    joined_df = lines_df.drop(SOURCE_FILE).join(F.broadcast(files_df), "path")
    columns = [SOURCE_FILE, "positions", "record"]
    # Drop only one header per file: any further line identical to it is a data record.
    repeated_headers_df = joined_df.where("record = header").select(columns)
    repeated_headers_df = repeated_headers_df.exceptAll(
        files_df.select(SOURCE_FILE, "positions", "header")
    )
    return (
        joined_df.where("record != header").select(columns).union(repeated_headers_df)
    )


def _read_export_records(
    spark: SparkSession,
    source: str | list[str],
    get_positions: Callable[[Column], Column],
) -> DataFrame:
    """Read each file's data records as the file name followed by the declared staging columns.

    `get_positions` maps a file's header record to the field index of each column.
    """
    files_df = _read_text(spark, source, wholetext=True)
    # File sizes come from the existing listing, so this check does not open or re-list any files.
    if files_df.where(_is_large_file()).rdd.getNumPartitions() == 0:
        records_df = _parse_whole_files(files_df, get_positions)
    else:
        lines_df = _read_large_file_lines(spark, source)
        headers_df = materialize(
            _find_line_delimited_headers(lines_df), "export-headers"
        )
        # Collects only one path per large file. Filtering on literal paths lets Spark prune them.
        is_line_delimited = F.col("_metadata.file_path").isin(
            [row[0] for row in headers_df[["path"]].collect()]
        )
        records_df = _parse_whole_files(
            files_df.where(~is_line_delimited), get_positions
        )
        records_df = records_df.union(
            _parse_line_records(lines_df, headers_df, get_positions)
        )
    columns = [
        _value(F.get("fields", F.col("positions")[index]))
        .cast(column.dataType)
        .alias(column.name)
        for index, column in enumerate(RAW_ORDERS)
    ]
    return records_df.withColumn("fields", _split_fields(F.col("record"))).select(
        SOURCE_FILE, *columns
    )


def read_raw_orders(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read export files by position into eight string columns, preceded by the source file name.

    Each file's header is skipped. Missing and empty fields become null; extra fields are dropped.
    `folder` may also be a list of files.
    """
    return _read_export_records(
        spark, folder, lambda header: F.lit(list(range(len(RAW_ORDERS))))
    )


def watch_export_files(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int = 100_000,
    max_age_days: int = 36_500,
) -> DataFrame:
    """Stream the `path` of each file that lands in `folder`, for use with `read_raw_orders`.

    The stream tracks files up to `max_age_days` older than the newest and ignores older ones.
    A glob character in a file name would make Spark read that batch's files more than once, so it
    fails the stream instead. `land_files` escapes such names.
    """
    is_safe = ~F.url_decode("_metadata.file_name").rlike(f"[{_GLOB_CHARS}]")
    wildcard_error = F.raise_error(
        F.concat(F.lit("wildcard in the name of "), "_metadata.file_path")
    )

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(
            maxFileAge=f"{max_age_days}d", maxFilesPerTrigger=max_files_per_trigger
        )
        files_df = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA)
        return files_df.select(
            F.when(is_safe, F.col("path")).otherwise(wildcard_error).alias("path")
        )

    return read_with_listing_limit(spark, read_stream)


def read_orders_by_header(
    spark: SparkSession, folder: str, meanings: Mapping[str, str] = HEADER_TO_COLUMN
) -> DataFrame:
    """Like `read_raw_orders`, but resolve column positions from each file's header.

    `meanings` maps header names to staging columns. Unknown names are ignored and missing columns
    are null. If several names map to the same column, the leftmost is used.
    """
    column_mapping = F.map_from_arrays(
        F.lit(list(meanings)), F.lit(list(meanings.values()))
    )

    def get_positions(header: Column) -> Column:
        column_names = F.transform(
            _split_fields(header),
            lambda field: column_mapping[
                F.lower(F.regexp_replace(_value(field), OUTER_WHITESPACE_PATTERN, ""))
            ],
        )
        # Bind the names to a lambda argument so that they are evaluated only once.
        return F.transform(F.array(column_names), find_column_indices)[0]

    def find_column_indices(column_names: Column) -> Column:
        return F.array(
            *[
                F.array_position(column_names, name).cast("int") - 1
                for name in ORDER_COLUMNS
            ]
        )

    return _read_export_records(spark, folder, get_positions)


def to_source_layout(star: Star) -> DataFrame:
    """Return fact rows with the source system's header. Dates outside the calendar are null."""
    order_lines_df = star.lines("full_date").withColumnRenamed(
        "full_date", "order_date"
    )
    return order_lines_df.select(ORDER_COLUMNS).toDF(*SOURCE_HEADER)
