"""Load CSV exports with a header row into raw tables, binding columns by name.

Exports carry spaced headers ("Campaign Name", "Lead Source", ...). CSV binds
columns by position, so a declared schema would silently swap reordered
columns. The reader therefore takes the header of the export folder, maps
each header to its raw column by name, reads every field as text and casts it
with ``try_cast`` (an uncastable value becomes NULL). Files in one folder must
share a header order; ``enforceSchema=false`` makes Spark fail on a file whose
header disagrees instead of binding it by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadflow.schemas import EXPORT_HEADERS, RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _header(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path).columns


def read_csv_export(
    spark: SparkSession,
    path: str,
    table: str,
    header_map: dict[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export of raw table ``table`` into its fixed raw schema.

    Headers are matched by name (``header_map`` defaults to the known export
    headers; a header that already is a raw column name also matches). Empty
    fields become NULL; extra columns are dropped; missing ones are typed NULLs.
    ``multi_line`` allows line breaks inside quoted fields, for which each file
    is read by one task; without it, large files are split.
    """
    schema = RAW_SCHEMAS[table]
    mapping = dict(header_map or EXPORT_HEADERS.get(table, {}))
    mapping.update({f.name: f.name for f in schema.fields})
    header = _header(spark, path, multi_line)
    text_schema = StructType([StructField(h, StringType(), True) for h in header])
    raw = (
        spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
        .option("enforceSchema", "false")
        .schema(text_schema)
        .csv(path)
    )
    by_column = {mapping[h]: h for h in header if h in mapping}
    cols = []
    for f in schema.fields:
        if f.name in by_column:
            text = F.nullif(F.col(f"`{by_column[f.name]}`"), F.lit(""))
            value = text if isinstance(f.dataType, StringType) else text.try_cast(f.dataType)
        else:
            value = F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def write_csv_export(df: DataFrame, path: str, header_map: dict[str, str], mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV export with the given raw-column -> header names.

    Whitespace is written as is and empty strings stay distinguishable from
    NULL on the way out; readers here treat both as NULL.
    """
    inverse = {v: k for k, v in header_map.items()}
    out = df.select(*[F.col(c).alias(inverse.get(c, c)) for c in df.columns])
    (
        out.write.mode(mode)
        .options(**CSV_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
