"""A column catalog from table schemas: one row per column with its flags.

The catalog is metadata: one row per column of each described table, built
from the tables' schemas (no data is read). Keys, identity and computed
columns are declared by the caller, since Parquet tables carry no
constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = ("table_name string, column_name string, data_type string, ordinal int, "
                  "is_computed boolean, is_key boolean, is_identity boolean")


def column_catalog(spark: SparkSession, schemas: dict[str, T.StructType],
                   keys: dict[str, list[str]] | None = None,
                   identity: dict[str, list[str]] | None = None,
                   computed: dict[str, list[str]] | None = None) -> DataFrame:
    """``(table_name, column_name, data_type, ordinal, is_computed, is_key, is_identity)``.

    ``data_type`` is the Spark type's simple name (``bigint``, ``decimal(19,4)``,
    ...); ``ordinal`` counts from 1 in schema order. Flags are matched by
    case-insensitive column name.
    """
    def declared(table: str, flags: dict[str, list[str]] | None) -> set[str]:
        return {c.lower() for c in (flags or {}).get(table, [])}

    rows = []
    for table, schema in schemas.items():
        k, i, c = declared(table, keys), declared(table, identity), declared(table, computed)
        for pos, fld in enumerate(schema.fields, start=1):
            name = fld.name.lower()
            rows.append((table, fld.name, fld.dataType.simpleString(), pos, name in c, name in k, name in i))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
