"""Schema drift and copy planning over a column catalog.

The catalog holds one row per column of every base table on both sides of
every database pair: ``(server, database, schema_name, table_name,
column_name, data_type, ordinal, is_computed, is_key, is_identity)``, with a
NULL server for the hub's local side. Database pairs come from the control
rows. All reports are joins over these two tables, covering every pair in one
query; names are matched case-insensitively and reported in the catalog's
spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.names import HUB_DATABASE, database_pair_label, with_name_parts

DRIFT_COLUMNS = ["database_pair", "source_table", "source_col", "target_table", "target_col"]

# What names a table in the catalog.
_TABLE_COLUMNS = ("database", "server", "schema_name", "table_name")

# Host types moved as text; a key of one of these types cannot drive a keyed copy.
TEXT_MOVED_TYPES = ["xml", "geography", "geometry", "hierarchyid"]
# The host type name of a row-version column.
ROW_VERSION_TYPE = "timestamp"


def _lower(c: str | Column) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def control_names(control: DataFrame, default_database: str = HUB_DATABASE) -> DataFrame:
    """Control rows with both names split into their parts (``t_*`` and ``s_*``)."""
    named = with_name_parts(control, "target_table", "t", default_database)
    return with_name_parts(named, "source_table", "s", default_database)


def database_pairs(control: DataFrame, default_database: str = HUB_DATABASE) -> DataFrame:
    """Distinct (target server, target database, source server, source database).

    From control rows with a source; compared case-insensitively, labelled
    ``tserver.tdb <= sserver.sdb`` with an empty local server.
    """
    named = control_names(control.where(F.col("source_table").isNotNull()), default_database)
    keys = [_lower("t_server").alias("ts_l"), _lower("t_database").alias("td_l"),
            _lower("s_server").alias("ss_l"), _lower("s_database").alias("sd_l")]
    grouped = named.groupBy(*keys).agg(
        F.min("t_server").alias("t_server"), F.min("t_database").alias("t_database"),
        F.min("s_server").alias("s_server"), F.min("s_database").alias("s_database"))
    return grouped.select("*", database_pair_label(F.col("t_server"), F.col("t_database"),
                                                   F.col("s_server"), F.col("s_database"))
                          .alias("database_pair"))


def catalog_sides(control: DataFrame, catalog: DataFrame,
                  default_database: str = HUB_DATABASE) -> DataFrame:
    """Catalog columns tagged with the database pair and side they belong to.

    ``(database_pair, side, table, tkey, col, ckey)`` with side 's' or 't';
    names as spelled in the catalog, keys lower-cased. A database on both
    sides of different pairs appears once per pair and side. One join of the
    catalog with the (small) list of pair sides.
    """
    pairs = database_pairs(control, default_database)
    ends = (pairs.select("database_pair", F.lit("s").alias("side"), F.col("ss_l").alias("srv"),
                         F.col("sd_l").alias("db"))
            .unionByName(pairs.select("database_pair", F.lit("t").alias("side"), F.col("ts_l").alias("srv"),
                                      F.col("td_l").alias("db"))))
    cat = catalog.select(F.lower("server").alias("c_srv"), F.lower("database").alias("c_db"),
                         "schema_name", "table_name", "column_name")
    joined = cat.join(ends, F.col("c_srv").eqNullSafe(F.col("srv")) & (F.col("c_db") == F.col("db")))
    table = F.concat_ws(".", "schema_name", "table_name")
    return joined.select("database_pair", "side", table.alias("table"), F.lower(table).alias("tkey"),
                         F.col("column_name").alias("col"), F.lower("column_name").alias("ckey")).distinct()


def _presence(sides: DataFrame) -> DataFrame:
    """Each side row with flags saying which sides hold its table and its column.

    The flags are partial aggregates per table and per column, joined back:
    a table with a huge number of columns is reduced on every executor, and
    the per-table flags (one row per table) are small enough to broadcast.
    """
    is_s = (F.col("side") == "s").cast("int")
    is_t = (F.col("side") == "t").cast("int")
    tables = sides.groupBy("database_pair", "tkey").agg(F.max(is_s).alias("tbl_s"), F.max(is_t).alias("tbl_t"))
    columns = sides.groupBy("database_pair", "tkey", "ckey").agg(F.max(is_s).alias("col_s"),
                                                                  F.max(is_t).alias("col_t"))
    return (sides.join(tables, ["database_pair", "tkey"])
                 .join(columns, ["database_pair", "tkey", "ckey"]))


def _as_drift(rows: DataFrame, with_col: bool) -> DataFrame:
    null = F.lit(None).cast("string")
    on_s = F.col("side") == "s"
    col = F.col("col") if with_col else null
    return rows.select("database_pair",
                       F.when(on_s, F.col("table")).alias("source_table"),
                       F.when(on_s, col).alias("source_col"),
                       F.when(~on_s, F.col("table")).alias("target_table"),
                       F.when(~on_s, col).alias("target_col"))


def _table_drift(present: DataFrame) -> DataFrame:
    return _as_drift(present.where(F.col("tbl_s") != F.col("tbl_t")), False)


def _column_drift(present: DataFrame) -> DataFrame:
    both = (F.col("tbl_s") == 1) & (F.col("tbl_t") == 1)
    return _as_drift(present.where(both & (F.col("col_s") != F.col("col_t"))), True)


def table_drift(control: DataFrame, catalog: DataFrame,
                default_database: str = HUB_DATABASE) -> DataFrame:
    """Tables present on only one side of a registered database pair."""
    return _table_drift(_presence(catalog_sides(control, catalog, default_database))).distinct()


def column_drift(control: DataFrame, catalog: DataFrame,
                 default_database: str = HUB_DATABASE) -> DataFrame:
    """Columns present on only one side, for tables present on both sides."""
    return _column_drift(_presence(catalog_sides(control, catalog, default_database))).distinct()


def current_drift(control: DataFrame, catalog: DataFrame,
                  default_database: str = HUB_DATABASE) -> DataFrame:
    """Distinct union of table and column drift, before any ignore list."""
    present = _presence(catalog_sides(control, catalog, default_database))
    both = (F.col("tbl_s") == 1) & (F.col("tbl_t") == 1)
    is_table = F.col("tbl_s") != F.col("tbl_t")
    flagged = present.where(is_table | (both & (F.col("col_s") != F.col("col_t"))))
    null = F.lit(None).cast("string")
    on_s = F.col("side") == "s"
    col = F.when(is_table, null).otherwise(F.col("col"))
    return flagged.select("database_pair",
                          F.when(on_s, F.col("table")).alias("source_table"),
                          F.when(on_s, col).alias("source_col"),
                          F.when(~on_s, F.col("table")).alias("target_table"),
                          F.when(~on_s, col).alias("target_col")).distinct()


def _drift_match(left: DataFrame, right: DataFrame) -> Column:
    """All five drift columns equal, case-insensitively, NULL equal to NULL."""
    return reduce(lambda a, b: a & b,
                  [F.lower(left[c]).eqNullSafe(F.lower(right[c])) for c in DRIFT_COLUMNS])


def schema_drift(control: DataFrame, catalog: DataFrame, ignore: DataFrame,
                 default_database: str = HUB_DATABASE) -> DataFrame:
    """Current drift minus the accepted differences."""
    drift = current_drift(control, catalog, default_database)
    ign = ignore.select(*DRIFT_COLUMNS).distinct()
    return drift.join(ign, _drift_match(drift, ign), "left_anti")


def with_adopted_columns(catalog: DataFrame, source: dict[str, str | None], target: dict[str, str | None],
                         names: list[str]) -> DataFrame:
    """The catalog after a replica has taken over source columns: plain columns behind the replica's others.

    ``source`` and ``target`` are object names split into server, database, schema and table. Columns that the
    catalog lists for the replica already are not added again.
    """
    def of(name: dict[str, str | None]) -> Column:
        return reduce(lambda a, b: a & b, [_lower(column).eqNullSafe(F.lit(name[part].lower() if name[part] else None))
                                           for column, part in (("server", "server"), ("database", "database"),
                                                                ("schema_name", "schema"), ("table_name", "table"))])

    held = catalog.where(of(target))
    table = held.agg(F.coalesce(F.max("ordinal"), F.lit(0)).alias("end"), *[F.first(c).alias(c) for c in _TABLE_COLUMNS]).first()
    wanted = catalog.where(of(source) & _lower("column_name").isin([n.lower() for n in names]))
    new = wanted.dropDuplicates(["column_name"]).join(held.select(_lower("column_name").alias("_held")),
                                                      _lower("column_name") == F.col("_held"), "left_anti")
    place = F.row_number().over(Window.partitionBy("table_name").orderBy("ordinal"))
    added = new.withColumn("ordinal", (place + table["end"]).cast("int")).withColumns(
        {**{c: F.lit(table[c]).cast("string") for c in _TABLE_COLUMNS},
         **{c: F.lit(False) for c in ("is_computed", "is_key", "is_identity")}})
    return catalog.unionByName(added.select(*catalog.columns))


def accept_drift(control: DataFrame, catalog: DataFrame, ignore: DataFrame,
                 default_database: str = HUB_DATABASE) -> DataFrame:
    """The new ignore list: the old rows as they are, then every current drift row."""
    return ignore.select(*DRIFT_COLUMNS).unionByName(
        schema_drift(control, catalog, ignore, default_database))


def unused_ignores(control: DataFrame, catalog: DataFrame, ignore: DataFrame,
                   default_database: str = HUB_DATABASE) -> DataFrame:
    """Distinct ignore rows that match no current drift row."""
    drift = current_drift(control, catalog, default_database)
    ign = ignore.select(*DRIFT_COLUMNS).distinct()
    return ign.join(drift, _drift_match(ign, drift), "left_anti")


def drift_summary(drift: DataFrame) -> DataFrame:
    """Counts of drift rows per database pair by kind."""
    return drift.groupBy("database_pair").agg(
        F.count_if(F.col("source_table").isNotNull() & F.col("source_col").isNull()).cast("bigint")
         .alias("source_tables"),
        F.count_if(F.col("target_table").isNotNull() & F.col("target_col").isNull()).cast("bigint")
         .alias("target_tables"),
        F.count_if(F.col("source_col").isNotNull()).cast("bigint").alias("source_columns"),
        F.count_if(F.col("target_col").isNotNull()).cast("bigint").alias("target_columns"))


def sync_candidates(control: DataFrame, catalog: DataFrame,
                    default_database: str = HUB_DATABASE) -> DataFrame:
    """Target tables of each pair that have a same-named source table.

    ``registered`` says whether some control row names that target table.
    """
    pairs = database_pairs(control, default_database)
    present = _presence(catalog_sides(control, catalog, default_database))
    candidates = (present.where((F.col("side") == "t") & (F.col("tbl_s") == 1))
                         .select("database_pair", "tkey", "table").distinct())
    named = control_names(control, default_database)
    reg = (named.select(_lower("t_server").alias("r_ts"), _lower("t_database").alias("r_td"),
                        F.lower(F.concat_ws(".", "t_schema", "t_table")).alias("tkey"))
                .distinct()
                .join(pairs.select("database_pair", "ts_l", "td_l"),
                      F.col("r_ts").eqNullSafe(F.col("ts_l")) & (F.col("r_td") == F.col("td_l")))
                .select("database_pair", "tkey", F.lit(True).alias("registered"))
                .distinct())
    return (candidates.join(reg, ["database_pair", "tkey"], "left")
                      .select("database_pair", F.col("table").alias("target_table"),
                              F.coalesce("registered", F.lit(False)).alias("registered")))


def _control_tables(control: DataFrame, catalog: DataFrame, side: str,
                    default_database: str = HUB_DATABASE) -> DataFrame:
    """Catalog columns of the source (``s``) or target (``t``) table of each control row."""
    named = control_names(control.where(F.col("source_table").isNotNull()), default_database)
    keys = named.select("target_table",
                        _lower(f"{side}_server").alias("k_server"), _lower(f"{side}_database").alias("k_db"),
                        _lower(f"{side}_schema").alias("k_schema"), _lower(f"{side}_table").alias("k_table"))
    cond = (keys["k_server"].eqNullSafe(F.lower(catalog["server"]))
            & (keys["k_db"] == F.lower(catalog["database"]))
            & (keys["k_schema"].eqNullSafe(F.lower(catalog["schema_name"])))
            & (keys["k_table"] == F.lower(catalog["table_name"])))
    return keys.join(catalog, cond, "inner").select(
        "target_table", F.lower("column_name").alias("column_key"), "column_name", "data_type",
        "is_computed", "is_key", "is_identity")


def choose_sync_modes(control: DataFrame, catalog: DataFrame,
                      default_database: str = HUB_DATABASE) -> DataFrame:
    """The mode of the next sync for every control row with a source.

    INCREMENTAL: one key column of a keyable type, a row-version column, the
    switch on and a watermark stored. BATCH: such a key. SIMPLE: otherwise.
    NULL when the source table is not in the catalog.
    """
    cols = _control_tables(control, catalog, "s", default_database).distinct()
    dtype = F.lower("data_type")
    per_table = cols.groupBy("target_table").agg(
        F.count_distinct(F.when(F.col("is_key"), F.col("column_key"))).alias("keys"),
        F.max(F.col("is_key") & dtype.isin(*TEXT_MOVED_TYPES)).alias("text_key"),
        F.max(dtype == ROW_VERSION_TYPE).alias("has_version"))
    rows = control.where(F.col("source_table").isNotNull()).select("target_table", "use_incremental", "watermark")
    single = (F.col("keys") == 1) & ~F.col("text_key")
    mode = (F.when(F.col("keys").isNull(), F.lit(None).cast("string"))
             .when(single & F.col("has_version") & F.coalesce(F.col("use_incremental"), F.lit(False))
                   & F.col("watermark").isNotNull(), F.lit("INCREMENTAL"))
             .when(single, F.lit("BATCH"))
             .otherwise(F.lit("SIMPLE")))
    return rows.join(per_table, "target_table", "left").select("target_table", mode.alias("mode"))


def copy_column_plan(control: DataFrame, catalog: DataFrame,
                     default_database: str = HUB_DATABASE) -> DataFrame:
    """Which columns each registered copy moves, with both types, and which it leaves out."""
    def side(s: str) -> DataFrame:
        return (_control_tables(control, catalog, s, default_database)
                .groupBy("target_table", "column_key")
                .agg(F.min("data_type").alias(f"{s}_type"), F.max("is_computed").alias(f"{s}_computed")))
    src, tgt = side("s"), side("t")
    both = src.select("target_table").distinct().join(tgt.select("target_table").distinct(), "target_table")
    joined = (src.join(both, "target_table", "left_semi")
                 .join(tgt.join(both, "target_table", "left_semi"), ["target_table", "column_key"], "full_outer"))
    on_both = F.col("s_type").isNotNull() & F.col("t_type").isNotNull()
    role = (F.when(on_both & F.col("t_computed"), F.lit("not_writable"))
             .when(on_both, F.lit("copied"))
             .when(F.col("s_type").isNotNull() & F.col("s_computed"), F.lit("not_writable"))
             .when(F.col("s_type").isNotNull(), F.lit("source_only"))
             .otherwise(F.lit("target_only")))
    return joined.select("target_table", "column_key", role.alias("role"),
                         F.col("s_type").alias("source_type"), F.col("t_type").alias("target_type"))
