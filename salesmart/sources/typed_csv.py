"""Export tables as CSV and read them back with their declared schemas."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.schemas import TEXT

_log = logging.getLogger(__name__)

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit file size, because CSV files that may contain multiline values are not splittable.
_RECORDS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: str) -> int:
    """Write `rows` to a new folder and return the row count. Empty input writes nothing."""
    if rows.isEmpty():
        return 0
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.options(**CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(folder)
    row_count = observation.get["rows"]
    _log.info("wrote %d rows to %s", row_count, folder)
    return row_count


def read_typed_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files, applying `schema` by position. A malformed value fails the job."""
    # Only string columns can contain line breaks. Without them, files stay splittable across tasks.
    has_string_columns = any(field.dataType == TEXT for field in schema)
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, mode="FAILFAST", multiLine=has_string_columns
    )
    return reader.csv(folder)
