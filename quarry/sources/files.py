"""File readers beyond plain Parquet: delimited text with footers and null markers,
nested delimiters, regex-captured logs, and partitioned or bucketed writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, paths: Sequence[str] | str, with_file: bool = False) -> DataFrame:
    """One row per line; optionally with the path of the file the line came from."""
    df = spark.read.text(paths)
    return df.select("value", F.col("_metadata.file_path").alias("file_path")) if with_file else df


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\x01", header: bool = False,
                   null_value: str | None = None, footer_pattern: str | None = None) -> DataFrame:
    """Typed delimited text. Lines matching ``footer_pattern`` (trailer records) are
    dropped before parsing; malformed fields become null. With ``header`` the first line
    of each file is left out."""
    # As CSV of one column, each file loses exactly its first line.
    one = {"sep": "\x00", "quote": "", "header": True}
    lines = spark.read.schema("value string").options(**one).csv(path) if header else spark.read.text(path)
    if footer_pattern:
        lines = lines.where(~F.col("value").rlike(footer_pattern))
    return parse_delimited(lines, "value", schema, sep, null_value)


def parse_delimited(lines: DataFrame, col: str, schema: StructType, sep: str = "\x01",
                    null_value: str | None = None) -> DataFrame:
    """Typed columns from a column of delimited text, all in the JVM (``from_csv``)."""
    opts = {"sep": sep}
    if null_value is not None:
        opts["nullValue"] = null_value
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return lines.select(F.from_csv(F.col(col), ddl, opts).alias("r")).select("r.*")


def split_nested(col: str, item_sep: str = ",", kv_sep: str = ":") -> tuple:
    """Array and map columns from the inner delimiter levels of a field."""
    return (F.split(F.col(col), F.lit(item_sep)), F.str_to_map(F.col(col), F.lit(item_sep), F.lit(kv_sep)))


def read_regex(lines: DataFrame, col: str, pattern: str, names: Sequence[str]) -> DataFrame:
    """One column per capture group; lines that do not match get nulls."""
    hit = F.col(col).rlike(pattern)
    return lines.select(*[F.when(hit, F.regexp_extract(F.col(col), pattern, i + 1)).alias(n) for i, n in enumerate(names)])


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], fmt: str = "parquet") -> None:
    """Dynamic multi-level partitions; only the partitions present are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
       .partitionBy(*cols).save(path))


def write_bucketed(df: DataFrame, table: str, col: str, n: int, sort: bool = True) -> None:
    """Hash ``col`` into ``n`` buckets of a catalog table, so later joins and
    aggregations on ``col`` need no shuffle."""
    w = df.write.mode("overwrite").bucketBy(n, col)
    if sort:
        w = w.sortBy(col)
    w.saveAsTable(table)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Quoted CSV files with a header line each, every text as it was written.

    Quotes are doubled inside quoted fields, which may hold line breaks, so a file is read as
    a whole by one task: export many files rather than a large one. A field without quotes
    and text is null; a quoted one without text is an empty text.
    """
    no_text = "\ue000"  # a private character: no field is read as null because of its text
    return (spark.read.schema(schema)
            .options(header=True, multiLine=True, quote='"', escape='"', nullValue=no_text, emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
            .csv(path))


# Characters of nested text: between fields, between items or map entries, between key and
# value; and the text that stands for null.
FIELD, ITEM, KEY, NULL = "\x01", "\x02", "\x03", "\\N"


def read_nested(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Nested delimited text, one row per line: ``fields`` gives each column's kind in order,
    ``text``, ``list`` or ``map``. An empty field is an empty list or map."""
    parts = F.split("value", FIELD, -1)

    def text(c: Column) -> Column:
        return F.when(c != NULL, c)

    def pair(entry: Column) -> Column:
        kv = F.split(entry, KEY, 2)
        return F.struct(F.get(kv, 0), text(F.get(kv, 1)))

    def column(i: int, kind: str) -> Column:
        field = text(F.get(parts, i))
        if kind == "text":
            return field
        items = F.when(field == "", F.array().cast("array<string>")).otherwise(F.split(field, ITEM, -1))
        return F.transform(items, text) if kind == "list" else F.map_from_entries(F.transform(items, pair))

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*[column(i, kind).alias(name) for i, (name, kind) in enumerate(fields.items())])
