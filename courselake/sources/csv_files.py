"""CSV readers and writers for incoming deliveries, which may be malformed, and for exports to downstream consumers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from courselake.operators.frames import union_all
from courselake.schema import STORED_TABLES
from courselake.sources.files import HadoopPath
from courselake.sources.records import merge_multiline_records

# Spark ignores names that start with an underscore, so this directory is not read as table data.
_IRREGULAR_LINES_PATH = "_irregular/lines"

# RFC 4180 in UTF-8. Whitespace is preserved, and null (an empty field) is distinct from the empty string ("").
_CSV_EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
MAX_RECORDS_PER_FILE = 2_000_000


def write_delivery_files(lines_df: DataFrame, folder: str) -> str:
    """Write ``(tabela, texto)`` to a new directory in the layout ``read_delivery_files`` expects, and return its path.

    Lines with a line break or a leading byte-order mark would not round-trip through a text file, so they are written
    separately as JSON. The same applies to lines for unknown tables, whose names may not be valid directory names.
    """
    is_regular = col("tabela").isin(list(STORED_TABLES)) & ~coalesce(
        "texto", lit("")
    ).rlike(r"[\r\n]|\A\uFEFF")
    lines_df = lines_df.select("tabela", "texto")
    lines_df.where(is_regular).write.partitionBy("tabela").text(folder)
    lines_df.where(~is_regular).write.json(f"{folder}/{_IRREGULAR_LINES_PATH}")
    return folder


def read_delivery_files(
    spark: SparkSession, folder: str, one_record_per_line: bool = False
) -> DataFrame:
    """Return ``(tabela, texto, file)`` for every record in the files under ``folder/tabela=<table>/``.

    Files are read as plain text, so they are splittable and an unclosed quote cannot corrupt adjacent records.
    Multiline records are then reassembled, unless ``one_record_per_line`` is set.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.schema("texto string, tabela string")

    columns = ["tabela", "texto", "_metadata.file_path AS file"]
    dfs = []
    if HadoopPath(spark, f"{folder}/tabela=*").last_match():
        if one_record_per_line:
            dfs.append(create_reader().text(folder).selectExpr(*columns))
        else:
            dfs.append(
                merge_multiline_records(create_reader().text(folder, lineSep="\n"))
            )
    if HadoopPath(spark, f"{folder}/{_IRREGULAR_LINES_PATH}").exists():
        dfs.append(
            create_reader()
            .json(f"{folder}/{_IRREGULAR_LINES_PATH}")
            .selectExpr(*columns)
        )
    if not dfs:
        raise FileNotFoundError(f"{folder} has no folder named tabela=<table>.")
    return union_all(dfs).withColumn("texto", expr("nullif(texto, '')"))


def write_csv_export(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV, capping the records per file because multiline CSV files are not splittable."""
    df.write.options(**_CSV_EXPORT_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(
        folder
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    # With the defaults for these two options, quoted empty fields would be read as null and NUL characters dropped.
    lossless_options = {"nullValue": uuid4().hex, "charToEscapeQuoteEscaping": '"'}
    reader = spark.read.options(
        **_CSV_EXPORT_OPTIONS,
        **lossless_options,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )
    return reader.csv(folder, schema)
