"""Declared schemas of the mail hub's tables and its state tables.

Jobs read with these schemas rather than inferring them, so a source that
changes shape fails loudly instead of flowing into a replica.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MAIL_LOG = _schema(
    ("log_id", T.LongType()), ("template_id", T.IntegerType()), ("registration_id", T.LongType()),
    ("country_code", T.StringType()), ("sender_address", T.StringType()),
    ("recipient_address", T.StringType()), ("subject", T.StringType()), ("sent_at", _TS),
    ("delivery_status", T.StringType()), ("workflow_id", T.LongType()), ("row_version", T.LongType()),
)

MAIL_LOG_REPLICA = _schema(
    ("log_id", T.LongType()), ("template_id", T.LongType()), ("registration_id", T.LongType()),
    ("country_code", T.StringType()), ("sender_address", T.StringType()),
    ("recipient_address", T.StringType()), ("subject", T.StringType()), ("sent_at", _TS),
    ("delivery_status", T.StringType()), ("local_note", T.StringType()), ("copied_at", _TS),
)

MAIL_FEED = T.StructType(MAIL_LOG.fields + [T.StructField("captured_at", _TS, True)])

REGISTRATION = _schema(
    ("registration_id", T.LongType()), ("account_email", T.StringType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("telephone", T.StringType()), ("country_code", T.StringType()),
    ("credit_limit", T.DecimalType(19, 4)), ("is_active", T.BooleanType()), ("created_at", _TS),
    ("last_sync_at", _TS),
)

MAIL_TEMPLATE = _schema(
    ("template_id", T.IntegerType()), ("template_code", T.StringType()), ("subject_line", T.StringType()),
    ("lang", T.StringType()), ("is_active", T.BooleanType()), ("updated_at", _TS),
)

COPY_CONTROL = _schema(
    ("target_table", T.StringType()), ("use_incremental", T.BooleanType()), ("source_table", T.StringType()),
    ("last_copy_at", _TS), ("watermark", T.StringType()), ("is_ok", T.BooleanType()),
    ("message", T.StringType()), ("source_count", T.LongType()), ("target_count", T.LongType()),
    ("last_count_at", _TS),
)

COPY_LOG = _schema(
    ("log_id", T.LongType()), ("logged_at", _TS), ("source_table", T.StringType()),
    ("target_table", T.StringType()), ("operation", T.StringType()), ("rows_affected", T.IntegerType()),
    ("message", T.StringType()),
)

COLUMN_CATALOG = _schema(
    ("database", T.StringType()), ("server", T.StringType()), ("schema_name", T.StringType()),
    ("table_name", T.StringType()), ("column_name", T.StringType()), ("data_type", T.StringType()),
    ("ordinal", T.IntegerType()), ("is_computed", T.BooleanType()), ("is_key", T.BooleanType()),
    ("is_identity", T.BooleanType()),
)

DRIFT_IGNORE = _schema(
    ("database_pair", T.StringType()), ("source_table", T.StringType()), ("source_col", T.StringType()),
    ("target_table", T.StringType()), ("target_col", T.StringType()),
)

FK_DECL = _schema(
    ("constraint_name", T.StringType()), ("child_table", T.StringType()),
    ("child_cols", T.ArrayType(T.StringType())), ("parent_table", T.StringType()),
    ("parent_cols", T.ArrayType(T.StringType())), ("trusted", T.BooleanType()),
)

# State kept by the jobs: control rows are appended, the latest per target
# (highest seq) is current; ``location`` names the published snapshot.
# What the library adds to a control row: its place in the series of rows, the folder of the current
# replica, the highest version that the change feed has brought, the version that rows without a version
# of their own stand for (NULL: the watermark), and folders of saved changes that are not merged yet.
SYNC_CONTROL = T.StructType(COPY_CONTROL.fields + [
    T.StructField("seq", T.LongType(), True), T.StructField("location", T.StringType(), True),
    T.StructField("feed_watermark", T.StringType(), True), T.StructField("base_watermark", T.StringType(), True),
    T.StructField("staged", T.ArrayType(T.StringType()), True)])

SYNC_LOG = _schema(
    ("seq", T.LongType()), ("logged_at", _TS), ("source_table", T.StringType()),
    ("target_table", T.StringType()), ("operation", T.StringType()), ("rows_affected", T.LongType()),
    ("message", T.StringType()),
)

# Orphans per foreign key after each sync.
ORPHAN_COUNTS = _schema(("seq", T.LongType()), ("constraint_name", T.StringType()), ("appeared", T.LongType()),
                        ("resolved", T.LongType()), ("orphan_rows", T.LongType()))

HUB_SCHEMAS = {
    "mail_log": MAIL_LOG, "mail_log_replica": MAIL_LOG_REPLICA, "mail_feed": MAIL_FEED,
    "registration": REGISTRATION, "mail_template": MAIL_TEMPLATE, "copy_control": COPY_CONTROL,
    "copy_log": COPY_LOG, "column_catalog": COLUMN_CATALOG, "drift_ignore": DRIFT_IGNORE,
    "fk_decl": FK_DECL,
}
