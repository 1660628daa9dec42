"""CSV reading and writing that preserves quotes, commas, line breaks and surrounding whitespace.

Spark cannot split a multiline CSV file across tasks, so large tables are written as folders of
many files. Large inputs should be delivered the same way, unless ``LINE_BREAKS_SETTING`` is set to
false to declare that each input line is exactly one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.model import RAW_TABLES, Table
from shelfline.sources.parquet_files import read_in_small_splits

LINE_BREAKS_SETTING = "spark.shelfline.csvLineBreaks"
PLAIN_ROWS_SETTING = "spark.shelfline.plainExportRows"
FILE_ROWS_SETTING = "spark.shelfline.csvFileRows"
MONEY_PLACES = 2
RATE_PLACES = 8

_DEFAULT_PLAIN_ROWS = 2_000_000
_DEFAULT_FILE_ROWS = 250_000
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Each file's header must match the schema, and a line with the wrong field count is an error.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_RAGGED_COLUMN = "_ragged"
_RAGGED_MARK = "[ragged line] "

# Spark reads both an empty field and "" as null, unless nullValue is set to something else.
# U+FFFF is a noncharacter, which Unicode reserves for such internal use.
_NULL_SENTINEL = "\uffffnull\uffff"


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, never in scientific notation."""
    return F.call_function("format_number", number, F.lit(f"{0:.{decimals}f}"))


def choose_export_compression(stored_df: DataFrame) -> str | None:
    """Return "gzip" if a stored table exceeds the row limit for uncompressed CSV, else None."""
    row_limit = stored_df.sparkSession.conf.get(
        PLAIN_ROWS_SETTING, str(_DEFAULT_PLAIN_ROWS)
    )
    return "gzip" if stored_df.count() > int(row_limit) else None


def write_csv(
    df: DataFrame,
    path: str,
    decimals: Mapping[str, int] | None = None,
    *,
    compression: str | None = None,
) -> None:
    """Write a new CSV folder. Nulls are empty; ``decimals`` sets decimal places per column."""
    formatted = {
        name: format_fixed_point(F.col(name), scale)
        for name, scale in (decimals or {}).items()
    }
    writer = df.withColumns(formatted).write.options(**_WRITE_OPTIONS)
    # The files are not splittable, so cap their size regardless of the table's size.
    max_file_rows = df.sparkSession.conf.get(FILE_ROWS_SETTING, str(_DEFAULT_FILE_ROWS))
    writer = writer.option("maxRecordsPerFile", max_file_rows)
    writer.csv(path, compression=compression)


def read_written_csv(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing empty strings from nulls.

    Uses small splits because, by default, Spark assigns more files to each task as the table grows,
    regardless of their compression ratio.
    """

    def scan(session: SparkSession) -> DataFrame:
        options = {**_READ_OPTIONS, "lineSep": "\n", "nullValue": _NULL_SENTINEL}
        return session.read.options(**options).schema(schema).csv(paths)

    return read_in_small_splits(spark, scan)


def get_raw_read_options(spark: SparkSession) -> dict[str, str]:
    """Return this session's CSV reader options for raw input files."""
    return {**_READ_OPTIONS, "multiLine": spark.conf.get(LINE_BREAKS_SETTING, "true")}


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an input file or folder using the declared types, without type inference.

    The header determines the column order and line separator. The result has the header's
    columns; any not declared in ``table`` are read as strings.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    options = {**get_raw_read_options(spark), "lineSep": line_sep}
    columns = spark.read.options(**options).csv(path).columns
    return load_csv(spark.read.options(**options), path, table, columns)


def load_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: Table,
    columns: Sequence[str],
) -> DataFrame:
    """Read CSV files with the given columns.

    For raw tables, a line with the wrong field count does not fail the read. It becomes a row with
    a marker and the original line in the first declared column and nulls in the other declared
    columns, so that validation can reject it.
    """
    declared = {field.name: field for field in StructType.fromDDL(table.schema)}
    schema = StructType(
        [declared.get(name, StructField(name, StringType())) for name in columns]
    )
    if table not in RAW_TABLES:
        return reader.csv(path, schema)

    permissive_reader = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=_RAGGED_COLUMN
    )
    df = permissive_reader.csv(path, schema.add(_RAGGED_COLUMN, StringType()))
    corrupt_record = F.concat(
        F.lit(_RAGGED_MARK), F.btrim(_RAGGED_COLUMN, F.lit("\r\n"))
    )
    replacements = {table.columns[0]: corrupt_record}
    column_exprs = {
        name: F.when(corrupt_record.isNull(), F.col(name)).otherwise(
            replacements.get(name)
        )
        for name in columns
        if name in declared
    }
    return df.withColumns(column_exprs).drop(_RAGGED_COLUMN)


def is_malformed_row(table: Table) -> Column:
    """Return a predicate matching rows read from lines with the wrong field count."""
    first_column, second_column, *_ = table.columns
    return F.isnull(second_column) & F.col(first_column).startswith(_RAGGED_MARK)
