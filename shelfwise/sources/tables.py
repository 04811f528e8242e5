"""Reading, conforming and writing the star schema's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An unquoted empty field reads as NULL and a quoted one ("") as the empty
# string; no text value is treated as NULL (the marker never occurs in data).
READ_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "multiLine": "true"}
# Columns that an extract may lack; they read as NULL.
OPTIONAL_COLUMNS = {"fact_sales": {"loaded_at"}}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored Parquet column can be read as the declared type without loss."""
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (declared.precision - declared.scale >= stored.precision - stored.scale
                and declared.scale >= stored.scale)
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(stored, (T.FloatType, T.IntegerType)):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True
    return False


def read_table(spark: SparkSession, path: str, table: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    Every stored row is returned unchanged (repeats, NULLs, blanks and case
    survive). A value that cannot be read as its declared type fails the read:
    CSV is parsed in FAILFAST mode with its columns matched by header name, and a
    Parquet file whose column types do not fit the declaration is refused before
    any row is scanned. With no table name
    the schema is taken from the files (inferred for CSV).
    """
    if table is None:
        if fmt == "csv":
            return spark.read.options(**READ_CSV_OPTIONS).option("inferSchema", "true").csv(path)
        return spark.read.format(fmt).load(path)
    schema = schemas.SOURCE_SCHEMAS.get(table) or schemas.DECLARED_SCHEMAS[table]
    if fmt == "csv":
        return _read_csv(spark, path, table, schema)
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif not _readable_as(stored[field.name], field.dataType):
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{table} at {path} does not fit its declared schema: " + "; ".join(problems))
    return spark.read.format(fmt).load(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read_csv(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    header = spark.read.options(**READ_CSV_OPTIONS).csv(path).columns
    missing = set(schema.fieldNames()) - set(header) - OPTIONAL_COLUMNS.get(table, set())
    if missing:
        raise ValueError(f"{table} at {path} lacks the columns {', '.join(sorted(missing))}")
    declared = {f.name: f for f in schema.fields}
    stored = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
    # whole rows are parsed, so an unreadable value fails the read even if its column is not used
    rows = (spark.read.schema(stored).options(**READ_CSV_OPTIONS).option("mode", "FAILFAST")
            .option("columnPruning", "false").option("enforceSchema", "false").csv(path))
    return rows.select(*[F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` with the table's declared schema."""
    return read_table(spark, f"{folder.rstrip('/')}/{table}.parquet", table)


def read_tables_summary(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """One row per source table: rows read and number of declared columns."""
    tables = tables or list(schemas.SOURCE_SCHEMAS)
    parts = [load(spark, folder, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(schemas.SOURCE_SCHEMAS[name].fields)).alias("columns"))
             for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, in declared column order.

    A column absent from ``df`` takes its declared default (or NULL when it has
    none); an explicit NULL in a present column stays NULL. Rows are neither added
    nor dropped.
    """
    schema = schemas.DECLARED_SCHEMAS[table]
    defaults = schemas.DEFAULTS.get(table, {})
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "csv", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    CSV gets a header line and standard double-quote escaping, so NULL (an empty
    field) stays distinct from the empty string (a quoted empty field) and text
    with commas, quotes or non-ASCII letters reads back intact.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_single_csv_report(df: DataFrame, path: str) -> None:
    """Write an ordered report as one CSV part, keeping the row order of ``df``.

    Reports are small by construction (top-n lists or one row per store or
    supplier); a single part keeps their order readable in one file.
    """
    write_table(df.coalesce(1), path, "csv")
