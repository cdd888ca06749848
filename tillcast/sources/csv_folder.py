"""Read and write folders of CSV files in which every file has its own header.

A logical file is either a plain file or, if written in parallel, a ``file_name=<name>``
directory of part files that each repeat the header. Multiline records are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillcast.functions.csv_text import split_line
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import Table
from tillcast.sources.files import exists, materialize, overwrite_output
from tillcast.sources.tables import read_table

# RFC 4180: quotes are doubled, whitespace is preserved, and nulls and empty strings are blank.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "comment": "\0",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty file without reading its contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return listing.select(
        _file_name(col("_metadata.file_path")).alias("file_name")
    ).distinct()


def read_csv_files(
    spark: SparkSession,
    folder: str,
    files: Sequence[str] | None,
    columns: Sequence[str],
) -> DataFrame:
    """Read one row per non-empty data line from ``files``, or from all files if None.

    Each row has ``file_name``, the raw ``line``, a ``problem`` code if the line cannot be
    parsed, and the requested columns as strings. Header names are matched case-insensitively.
    Duplicate names resolve to the first occurrence, and missing columns are null.
    """
    lines = _materialize_lines(spark, folder, files)
    first_line = min_by("line", "position")
    positions_sql = ", ".join(f"array_position(header, '{name}')" for name in columns)
    headers = (
        lines.filter("starts_file")
        .groupBy("path")
        .agg(
            F.min("position").alias("header_position"),
            when(first_line != "", split_line(lower(first_line))).alias("header"),
        )
        .selectExpr(
            "path",
            "header_position",
            "array_size(header) AS width",
            f"array({positions_sql}) AS places",
        )
        .withColumn("file_name", _file_name(col("path")))
    )
    # The explode blocks predicate pushdown, which would re-parse the line for each filtered field.
    parsed_df = (
        lookup(lines, materialize_if_large(headers), ["path"], spread_by="position")
        .filter("position != header_position AND line != ''")
        .withColumn("fields", explode(array(split_line(col("line")))))
    )
    return parsed_df.selectExpr(
        "file_name",
        "line",
        """CASE WHEN width IS NULL THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) != width THEN 'wrong_field_count' END AS problem""",
        *(
            f"get(fields, int(places[{index}]) - 1) AS {name}"
            for index, name in enumerate(columns)
        ),
    )


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str] | str | None = None
) -> None:
    """Overwrite ``path`` with CSV files that have a header and use minimal quoting."""
    output_df = df.select(*parse_column_list(columns or df.columns))
    overwrite_output(output_df, path, "csv", **_WRITE_OPTIONS)


def parse_column_list(columns: Sequence[str] | str) -> list[str]:
    """Return a list of column names from a sequence or a comma-separated string."""
    if isinstance(columns, str):
        return [name.strip() for name in columns.split(",")]
    return list(columns)


def unpack_files(lines: DataFrame, folder: str, piece_lines: int = 200_000) -> None:
    """Write a table of ``file_name``, ``line_no`` and ``line`` out as a folder of files.

    Large files are split into parts so that no single task has to write a whole one.
    """
    chunked_df = lines.withColumn("piece", expr(f"line_no DIV {piece_lines}"))
    headers = (
        chunked_df.select("file_name", "piece")
        .distinct()
        .join(lines.filter("line_no = 1"), "file_name", "left")
        .fillna({"line_no": 1, "line": ""})
    )
    (
        chunked_df.filter("line_no > 1")
        .unionByName(headers)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .partitionBy("file_name", "piece")
        .text(folder, lineSep="\r\n")
    )


def ensure_unpacked_folder(
    spark: SparkSession, data_dir: str, table: Table, work_dir: str
) -> str:
    """Unpack a table of lines into files if not already done, and return the folder path."""
    folder = f"{work_dir}/{table.name}"
    if not exists(spark, f"{folder}/_SUCCESS"):
        unpack_files(read_table(spark, data_dir, table), folder)
    return folder


def _materialize_lines(
    spark: SparkSession, folder: str, files: Sequence[str] | None
) -> DataFrame:
    """Read all lines with a position that increases monotonically within each file block.

    Positions depend on the scan's input splits, so they are materialized before being used
    to distinguish a header from an identical data line.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    path = col("_metadata.file_path")
    if files is not None:
        text_df = text_df.filter(_file_name(path).isin(list(files)))
    return materialize(
        text_df.select(
            path.alias("path"),
            (col("_metadata.file_block_start") == 0).alias("starts_file"),
            monotonically_increasing_id().alias("position"),
            expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
            ),
        )
    )


def _file_name(path: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = regexp_extract(path, "/file_name=([^/]+)/piece=[^/]+/[^/]+$", 1)
    return when(
        partition_value != "", percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(substring_index(path, "/", -1)))
