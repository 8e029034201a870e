"""CSV and JSON exports that read back exactly what they wrote.

CSV: a header; a field is quoted when it holds a comma, a quote or a line
break, has blanks at an edge, or is the empty string, and quotes inside are
doubled; NULL is an empty field. Timestamps are written as
``yyyy-MM-dd HH:mm:ss``. Columns are bound by name on read, never by
position.

JSON: one object per line, NULL fields written as ``null`` rather than
left out, local timestamps as ISO-8601 text without an offset, non-ASCII
text unescaped.

In both, a fraction of a second follows the time where it isn't zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from smogline.sources import records, versioned

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss"

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# A text field is quoted when it holds a delimiter, a quote or a line break,
# starts or ends with white space, or is empty (so that it is not NULL).
_NEEDS_QUOTES = r'[",\r\n]|^\s|\s$'


def _with_fraction(c: Column, pattern: str) -> Column:
    """A local time as text, with microseconds only where they aren't zero."""
    fraction = F.date_format(c, ".SSSSSS")
    return F.concat(F.date_format(c, pattern), F.when(fraction == ".000000", "").otherwise(fraction))


def json_fields(df: DataFrame) -> list[Column]:
    """The columns of ``df`` as JSON takes them: local times as ISO-8601 text."""
    return [
        _with_fraction(F.col(f"`{f.name}`"), JSON_TIMESTAMP).alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]


def _csv_field(c: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        text = F.when(c.rlike(_NEEDS_QUOTES) | (c == F.lit("")), quoted).otherwise(c)
    elif isinstance(data_type, TimestampNTZType):
        text = _with_fraction(c, CSV_TIMESTAMP)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row rendered as one CSV line, in ``df``'s column order; the column is named by the header."""
    header = ",".join(df.columns)
    fields = [_csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias(header))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row in each file, in its column order.

    The lines of :func:`csv_lines` are written as plain text, so line breaks in names stay as they are.
    """
    lines = csv_lines(df)
    header = lines.columns[0]
    first_of_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = F.when(first_of_task, F.concat(F.lit(f"{header}\n"), F.col(f"`{header}`"))).otherwise(F.col(f"`{header}`"))
    written = Observation()
    lines.select(text.alias("value")).observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode).text(path)
    if not dict(written.get).get("rows"):
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").text(path)
    versioned.rename_files(df.sparkSession, path, ".txt", ".csv")


# Marks a quoted empty field while reading, to tell it from an empty (NULL) one.
_QUOTED_EMPTY = "\u0001"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every column as text, a large file in many tasks.

    An empty field is NULL and a quoted empty field (``""``) is the empty string. All files must
    have the same header.
    """
    expected, names = records.header_of(spark, path)
    found = records.csv_records(spark, path)
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, char_length(record) - 1)")).otherwise(F.col("record"))
    found = found.select("first", record.alias("record"))
    header = F.regexp_replace("record", "^\ufeff", "")
    other = F.raise_error(F.concat(F.lit(f"files in {path} have different headers: "), header))
    found = found.where(F.when(F.col("first") & (header != F.lit(expected)), other).otherwise(~F.col("first")))
    if len(names) > 1:
        found = found.where("record != ''")
    schema = StructType([StructField(f"c{n}", StringType()) for n in range(len(names))])
    fields = F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), _CSV_OPTIONS | {"emptyValue": _QUOTED_EMPTY})
    text = found.select(fields.alias("fields")).select("fields.*").toDF(*names)
    return text.select(
        *[
            F.when(F.col(f"`{c}`") == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in text.columns
        ]
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder by header name and cast each column to ``schema``.

    Missing columns raise.
    """
    text = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    columns = []
    for f in schema.fields:
        columns.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    return text.select(*columns)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON records with explicit NULLs and offset-free ISO timestamps."""
    (
        df.select(json_fields(df))
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records written by :func:`write_json` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", f"{JSON_TIMESTAMP}[.SSSSSS]")
        .option("mode", "FAILFAST")
        .json(path)
    )


def normalize_header(name: str) -> str:
    """A header stripped (with any byte-order mark), lower-cased, inner spaces as ``_``."""
    return "_".join(name.replace("\ufeff", "").strip().lower().split(" "))


def read_text_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV export read as text, with normalised headers, keeping ``columns`` by name.

    A byte-order mark is dropped by the reader; headers are stripped,
    lower-cased and joined with ``_`` before the columns are picked.
    """
    text = read_csv_text(spark, path)
    text = text.toDF(*[normalize_header(c) for c in text.columns])
    missing = [c for c in columns if c not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def publish_json(df: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``df`` as JSON records in a new committed version; return them read back.

    Readers of ``table_dir`` see the new records only once every file is
    written (see :mod:`smogline.sources.versioned`).
    """
    target = f"{table_dir.rstrip('/')}/{versioned.new_version_name()}"
    write_json(df, target)
    versioned.mark_committed(df.sparkSession, target)
    return read_json(df.sparkSession, target, df.schema)
