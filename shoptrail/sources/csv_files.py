"""CSV readers and writers for storefront feeds and table exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.schemas import Feed

# Standard CSV: quotes inside a quoted field are escaped by doubling, and backslashes are literal.
_DIALECT = {"escape": '"'}
_FEED_OPTIONS = {**_DIALECT, "header": "true", "recursiveFileLookup": "true"}
_EXPORT_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "quoteAll": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
_FIELD_AND_COMMA = '"?((?<=")[^"]*(?=")|[^,]*)"?,'

LINES_PER_PART = 500_000


def _build_string_schema(feed: Feed) -> str:
    return ", ".join(f"{name} string" for name in feed.columns)


def is_blank(line: ColumnOrName) -> Column:
    """Return whether a line is empty or whitespace-only, which the CSV reader skips."""
    return as_column(line).rlike(r"^[\x00-\x20]*\z")


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse an epoch string of ASCII digits with an optional sign as a 64-bit integer.

    Any other input, including whitespace-padded or out-of-range values, returns null.
    """
    return F.when(
        as_column(text).rlike(r"^[+-]?[0-9]+\z"), as_column(text).try_cast("long")
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    parsed_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(as_column(line).contains('"'), parsed_fields).otherwise(
        F.split(line, ",")
    )


def read_feed_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a CSV file, or all files under a directory, tolerating malformed lines.

    The first non-blank line of each file is always treated as the header. Fields are mapped by
    position; empty or missing fields become null and extra fields are dropped. The event time is
    read as a string and parsed separately because the CSV reader would accept non-ASCII digits.
    """
    records = (
        spark.read.schema(_build_string_schema(feed)).options(**_FEED_OPTIONS).csv(path)
    )
    return records.withColumn("epoch_s", parse_epoch("epoch_s"))


def read_csv_feeds(
    spark: SparkSession, paths: dict[Feed, str]
) -> dict[Feed, DataFrame]:
    return {feed: read_feed_csv(spark, path, feed) for feed, path in paths.items()}


def stream_feed_csv(reader: DataStreamReader, path: str, feed: Feed) -> DataFrame:
    """Stream records parsed as in ``read_feed_csv``, adding the source ``file_name``."""
    records = (
        reader.schema(_build_string_schema(feed)).options(**_FEED_OPTIONS).csv(path)
    )
    return records.withColumns(
        {
            "epoch_s": parse_epoch("epoch_s"),
            "file_name": _extract_source_file_name("_metadata.file_path"),
        }
    )


def _extract_source_file_name(uri: ColumnOrName) -> Column:
    """Extract the base name, or the original file name for a ``land_csv_files`` part file."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    marker = "/file_name="
    partition_value = F.substring_index(F.substring_index(uri, marker, -1), "/", 1)
    return F.when(
        as_column(uri).contains(marker), percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(F.substring_index(uri, "/", -1)))


def land_csv_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived ``file_name, line_no, line_text`` rows to a landing directory as CSV files.

    Large files are written by multiple tasks as ``file_name=<name>/part=<n>/...``. The header is
    repeated in each subsequent part so that every part is a standalone CSV file.
    """
    parts = lines.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    prior_parts_window = (
        Window.partitionBy("file_name")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    headers = (
        parts.filter(~is_blank("line_text"))
        .groupBy("file_name", "part")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first_line"))
        .select(
            "file_name",
            "part",
            F.min("first_line").over(prior_parts_window).alias("header"),
        )
        .filter(F.col("header").isNotNull())
        .select("file_name", "part", "header.*")
    )
    (
        parts.unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(path)
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, with strings unchanged and times in UTC."""
    df.write.options(**_EXPORT_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_export``, failing on any record that doesn't match the schema."""
    reader = spark.read.schema(schema).options(**_EXPORT_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
