"""Read and write manually maintained CSV files of trades and target allocations.

Trade files are read as text, because Spark's CSV reader tolerates stray quotes, rounds high-precision prices and does
not expose line numbers. Large files are split across tasks like any text file. A logical file may also be a
`file_name=<name>` directory of sequentially numbered part files. Many small files may be compacted into a bundle: a
`files.bundle` directory of part files, in which each line is prefixed with its URL-encoded file name as an extra field.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, replace

from deskbook.domain import TRADE_COLUMNS
from deskbook.functions.columns import aliased_exprs, named_columns
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.sources.schemas import SCHEMAS
from deskbook.storage.scratch import materialize
from deskbook.storage.table import Table

LINE_END = "\n"
BUNDLE_FOLDER = "files.bundle"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A field is either fully quoted, with inner quotes doubled, or quote-free. Possessive quantifiers avoid stack overflow.
_CSV_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Validation regex and SQL type for each non-string trade column.
_TYPED_COLUMN_FORMATS = {
    "trade_id": ("-?[0-9]+", "bigint"),
    "trade_date": ("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    "quantity": ("-?[0-9]+", "bigint"),
    "price": ("-?[0-9]{1,14}([.][0-9]{1,4})?", "decimal(18,4)"),
}


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of all files in a directory. Without `line_end`, LF, CR and CRLF are all line separators."""
    _limit_listing_parallelism(spark)
    return _add_line_location(
        spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True)
    )


def read_lines_stream(
    spark: SparkSession, folder: str, line_end: str | None = None, **options: int
) -> DataFrame:
    """Stream the lines of files arriving in a directory, with the same schema as `read_lines`."""
    _limit_listing_parallelism(spark)
    return _add_line_location(
        spark.readStream.options(**options).text(
            folder, lineSep=line_end, recursiveFileLookup=True
        )
    )


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into file_name, line_no, outcome, the typed trade columns, and raw_line if it was rejected.

    The outcome is 'skipped' for a file's first line and for empty lines, 'loaded' for nine well-formed fields, and
    'rejected' otherwise. Empty fields become null, and whitespace is not trimmed.
    """
    parsed = materialize(
        _parse_trade_columns(
            lines.selectExpr("*", "monotonically_increasing_id() AS position")
        ),
        "trade-lines",
    )
    lines_before = "sum(lines) OVER (PARTITION BY whole_file ORDER BY length(file_path), file_path, block) - lines"
    block_offsets = (
        parsed.groupBy("file_path", "block")
        .agg(*named_columns(lines="count(*)", first_position="min(position)"))
        .transform(_add_file_names)
        .selectExpr(
            "file_path",
            "block",
            "file_name",
            f"{lines_before} - first_position + 1 AS shift",
        )
    )
    return parsed.join(
        materialize(block_offsets, "line-numbers"), ["file_path", "block"]
    ).selectExpr(
        "file_name",
        "CAST(position + shift AS int) AS line_no",
        """CASE WHEN position + shift = 1 OR raw_line = '' THEN 'skipped'
                WHEN raw_line IS NULL THEN 'loaded'
                ELSE 'rejected' END AS outcome""",
        *TRADE_COLUMNS,
        "raw_line",
    )


def select_loaded_trades(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome = 'loaded'").select(
        "file_name", "line_no", *TRADE_COLUMNS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome = 'rejected'").select(
        "file_name", "line_no", "raw_line"
    )


def build_load_log(parsed: DataFrame) -> DataFrame:
    """Summarize each file: line counts by outcome, and the date range and total quantity of its loaded trades."""
    line_counts = {
        f"{outcome}_lines": f"count_if(outcome = '{outcome}')"
        for outcome in ("skipped", "loaded", "rejected")
    }
    trade_aggs = {
        "first_trade_date": "min(trade_date)",
        "last_trade_date": "max(trade_date)",
        "total_quantity": "sum(quantity)",
    }
    loaded_aggs = {
        name: f"{expr} FILTER (WHERE outcome = 'loaded')"
        for name, expr in trade_aggs.items()
    }
    return parsed.groupBy("file_name").agg(*named_columns(**line_counts, **loaded_aggs))


def restore_files(archive: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write archived lines (file_name, line_no, raw_line) back as files, partitioned by `partition_columns`.

    Lines are range-partitioned, so a large file is written as several part files in parallel.
    """
    sorted_lines = _range_partition_and_sort(
        archive, *partition_columns, "file_name", "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy(
        *partition_columns, "file_name"
    ).text(folder, lineSep=LINE_END)


def restore_as_bundle(archive: DataFrame, folder: str) -> None:
    """Write archived lines as a bundle. It reads back like `restore_files` output, but needs only one file per task."""
    labelled_lines = _range_partition_and_sort(
        archive, "file_name", "line_no"
    ).selectExpr(
        "concat(replace(url_encode(file_name), '+', '%20'), ',') AS label", "raw_line"
    )
    line_end = lit(LINE_END)
    prefixed_lines = labelled_lines.select(
        concat("label", replace("raw_line", line_end, concat(line_end, "label")))
    )
    prefixed_lines.write.text(f"{folder}/{BUNDLE_FOLDER}", lineSep=LINE_END)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV so that its values round-trip through `read_csv_table`."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def store_trade_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse the lines, overwrite the `trades` and `quarantine` tables, and return the stored trades."""
    spark = lines.sparkSession
    parsed = parse_trade_lines(lines)
    Table(spark, f"{output_dir}/quarantine").replace(rejected_lines(parsed))
    return Table(spark, f"{output_dir}/trades").replace(select_loaded_trades(parsed))


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table from CSV with a header. A header mismatch or a malformed value fails the job.

    An unquoted empty field is null, while a quoted empty field is an empty string.
    """
    return spark.read.csv(
        path,
        schema=SCHEMAS[table],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # The reader maps empty fields to this sentinel and the sentinel to null, so it must not match any real value.
        nullValue=uuid4().hex,
    )


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to two tasks per core, unless the session already configures it.

    By default Spark launches one task per file, and each task result is many times larger than the file's metadata.
    The setting is not restored afterwards, because streams list their files again for every micro-batch.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, 2 * spark.sparkContext.defaultParallelism)


def _range_partition_and_sort(archive: DataFrame, *columns: str) -> DataFrame:
    return archive.repartitionByRange(
        get_shuffle_partitions(archive.sparkSession), *columns
    ).sortWithinPartitions(*columns)


def _add_line_location(text_df: DataFrame) -> DataFrame:
    """Add each line's file path and block offset. Bundled lines get the equivalent `file_name=<name>` part path."""
    lines = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value"
    ).selectExpr(
        "*",
        "substring_index(file_path, '/', -1) AS part",
        "left(file_path, length(file_path) - length(part)) AS folder",
        f"if(endswith(folder, '/{BUNDLE_FOLDER}/'), substring_index(value, ',', 1), NULL) AS label",
    )
    return lines.selectExpr(
        "coalesce(concat(folder, 'file_name=', replace(label, '%', '%25'), '/', part), file_path) AS file_path",
        "block",
        "if(label IS NULL, value, substr(value, length(label) + 2)) AS raw_line",
    )


def _add_file_names(blocks: DataFrame) -> DataFrame:
    """Add the path and name of each part's logical file. Both paths and partition values are URL-encoded."""
    url_decode_expr = "url_decode(replace({}, '+', '%2B'))".format
    partition_value = url_decode_expr(
        "replace(substr(last_step, length('file_name=') + 1), '__HIVE_DEFAULT_PARTITION__')"
    )
    return blocks.selectExpr(
        "*",
        "regexp_replace(file_path, '(/file_name(=|%3D)[^/]*)/[^/]*$', '$1') AS whole_file",
        url_decode_expr("substring_index(whole_file, '/', -1)") + " AS last_step",
        f"if(whole_file = file_path, last_step, {partition_value}) AS file_name",
    )


def _parse_trade_columns(lines: DataFrame) -> DataFrame:
    """Add the typed trade columns, and keep raw_line only for lines that fail to parse."""
    unquote_expr = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields_expr = f"""
        CASE WHEN raw_line RLIKE r'\\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(TRADE_COLUMNS) - 1}}}\\z'
        THEN transform(regexp_extract_all(concat(raw_line, ','), r'({_CSV_FIELD_PATTERN}),'), f -> nullif({unquote_expr}, '')) END"""
    raw_exprs = {name: f"fields[{index}]" for index, name in enumerate(TRADE_COLUMNS)}
    cast_exprs = {
        name: f"CASE WHEN {raw_exprs[name]} RLIKE r'\\A{pattern}\\z' THEN try_cast({raw_exprs[name]} AS {data_type}) END"
        for name, (pattern, data_type) in _TYPED_COLUMN_FORMATS.items()
    }
    all_casts_valid = " AND ".join(
        f"({raw_exprs[name]} IS NULL OR {name} IS NOT NULL)"
        for name in _TYPED_COLUMN_FORMATS
    )
    return (
        lines.selectExpr("*", f"{fields_expr} AS fields")
        .selectExpr("*", *aliased_exprs(raw_exprs | cast_exprs))
        .withColumn(
            "raw_line",
            F.expr(f"if(fields IS NOT NULL AND {all_casts_valid}, NULL, raw_line)"),
        )
        .drop("fields")
    )
