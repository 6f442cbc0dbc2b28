"""Database sources and sinks over Spark's JDBC connector.

Reads push the whole query to the database (``read_sql``) or split a table into ranges
of a numeric column fetched in parallel, a fixed number of rows per round trip
(``read_sql_chunked``). Typed writes create the table with mapped column types first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_sql(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The whole result of a query, run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", sql).options(**(properties or {})).load()


def read_sql_chunked(
    spark: SparkSession,
    url: str,
    table: str,
    split_col: str,
    bounds: tuple[int, int],
    parts: int,
    fetch: int = 100,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A table read as ``parts`` parallel range queries on ``split_col`` (``bounds`` only set
    the stride; no row is filtered out), each fetching ``fetch`` rows per round trip."""
    lower, upper = bounds
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", split_col)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(parts))
        .option("fetchsize", str(fetch))
        .options(**(properties or {}))
        .load()
    )


def sql_type(dtype: T.DataType) -> str | None:
    """Column type to create for a Spark type: text → VARCHAR(255), dates and times → DATE,
    floating point → FLOAT(3), integers → INT; None leaves the choice to the database."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "VARCHAR(255)"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "DATE"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "FLOAT(3)"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "INT"
    return None


def column_types(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """``(position, column_name, sql_type)`` for every column, position from 1."""
    rows = [(i + 1, f.name, sql_type(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, sql_type string")


def create_table_ddl(schema: T.StructType, table: str) -> str:
    """``CREATE TABLE`` text with the mapped column types; unmapped columns use the
    connector's default for their Spark type."""
    defaults = {
        T.BooleanType: "BOOLEAN",
        T.BinaryType: "BLOB",
        T.DecimalType: "DECIMAL(38, 18)",
    }
    cols = []
    for f in schema.fields:
        typ = sql_type(f.dataType) or next((v for k, v in defaults.items() if isinstance(f.dataType, k)), "VARCHAR(255)")
        cols.append(f'"{f.name}" {typ}')
    return f"CREATE TABLE {table} ({', '.join(cols)})"


def write_typed_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Create ``table`` with mapped column types (replacing it) and load every row of ``df``.

    The DDL runs once on the driver through the JDBC driver; rows are inserted by the
    executors in parallel. Dates and times are cast to dates to fit the DATE columns."""
    props = dict(properties or {})
    spark = df.sparkSession
    cast = df.select(
        *[
            F.to_date(F.col(f.name)).alias(f.name) if sql_type(f.dataType) == "DATE" else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DROP TABLE {table}")
        except Exception as missing:  # the table may not exist yet
            del missing
        stmt.executeUpdate(create_table_ddl(df.schema, table))
    finally:
        conn.close()
    cast.write.mode("append").jdbc(url, table, properties=props)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a database table with the rows of ``df`` (truncating when the table exists)."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=dict(properties or {}))
