"""Column-type mapping and table DDL for typed database writes (no database needed)."""

from __future__ import annotations

from pyspark.sql import types as T

from stockplan.sources import jdbc


def test_type_mapping_and_ddl(spark):
    schema = T.StructType(
        [
            T.StructField("sku", T.StringType()),
            T.StructField("qty", T.LongType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("ratio", T.DoubleType()),
            T.StructField("day", T.DateType()),
            T.StructField("at", T.TimestampNTZType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    rows = [tuple(r) for r in jdbc.column_types(spark, schema).collect()]
    assert rows == [
        (1, "sku", "VARCHAR(255)"), (2, "qty", "INT"), (3, "n", "INT"), (4, "ratio", "FLOAT(3)"),
        (5, "day", "DATE"), (6, "at", "DATE"), (7, "ok", None),
    ]
    ddl = jdbc.create_table_ddl(schema, "order_plan")
    assert ddl == (
        'CREATE TABLE order_plan ("sku" VARCHAR(255), "qty" INT, "n" INT, "ratio" FLOAT(3), '
        '"day" DATE, "at" DATE, "ok" BOOLEAN)'
    )
