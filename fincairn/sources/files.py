"""Reading and writing tables: Parquet, CSV and managed catalog tables."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from fincairn.functions.names import quote, sql_string
from fincairn.sources import schemas

NULL_MARK = "\\N"


def missing_as_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, so 'missing' has one representation."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(f"nanvl({quote(f.name)}, NULL) AS {quote(f.name)}")
        else:
            cols.append(quote(f.name))
    return df.selectExpr(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet, optionally with a declared schema, with NaN read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return missing_as_null(reader.parquet(path))


def table_path(folder: str, table: str) -> str:
    """Where a raw table lives in a folder of Parquet exports."""
    return os.path.join(folder, f"{table}.parquet")


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table of a folder with its declared schema."""
    return read_parquet(spark, table_path(folder, table), schemas.schema(table))


def read_raw_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables of a folder, keyed by table name."""
    names = tables or schemas.CREDIT_TABLES
    return {t: read_raw(spark, folder, t) for t in names}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a header, a declared schema and IEEE infinities.

    Rows that do not fit the schema raise (``mode=FAILFAST``) instead of turning
    into nulls, and no inference pass is spent.
    """
    df = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .option("nanValue", "NaN")
        .option("emptyValue", "")
        .option("nullValue", NULL_MARK)  # what an empty field reads as, so that a quoted empty text stays one
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
    return missing_as_null(df)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV export with a header and no index column, replacing earlier output.

    Nulls are empty fields and infinities are written as ``inf``/``-inf``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, dictionary: bool = True) -> None:
    """Write Parquet, replacing earlier output.

    Looking each value up in its column's dictionary takes half of the time of writing hundreds of numeric columns;
    without ``dictionary`` the files are larger instead.
    """
    df.write.mode("overwrite").option("parquet.enable.dictionary", str(dictionary).lower()).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def write_json(spark: SparkSession, data: object, path: str) -> None:
    """Write small metadata (levels, metrics) as one line of JSON, replacing earlier output."""
    spark.range(1).select(F.lit(json.dumps(data))).coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> object:
    """Read metadata that ``write_json`` wrote."""
    return json.loads(spark.read.text(path).first()[0])


#: Versions that this process wrote, by the name that readers use.
_VERSIONS: dict[str, list[str]] = {}


def save_table(df: DataFrame, name: str, dictionary: bool = True, **properties: str) -> None:
    """Write a new managed Parquet table and point the name that readers use at it.

    The name is a catalog view over the newest version.  Earlier versions stay, so frames and sessions that
    still read one are not disturbed.  ``properties`` are kept with the name (see ``table_properties``).
    ``dictionary`` is that of ``write_parquet``.
    """
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").option("parquet.enable.dictionary", str(dictionary).lower()).saveAsTable(version)
    notes = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in ({"version": version} | properties).items())
    _VERSIONS.setdefault(name, []).append(version)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} TBLPROPERTIES ({notes}) AS SELECT * FROM {quote(version)}")


def drop_earlier_versions(spark: SparkSession, name: str) -> int:
    """Drop all versions of a table that this process wrote, except the newest; returns how many.

    Frames that still read an earlier version fail afterwards.  Versions of other processes stay.
    """
    *earlier, newest = _VERSIONS.get(name, [None])
    for version in earlier:
        spark.sql(f"DROP TABLE IF EXISTS {quote(version)}")
    if earlier:
        _VERSIONS[name] = [newest]
    return len(earlier)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties that ``save_table`` kept with a name; empty if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    return {row[0]: row[1] for row in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}
