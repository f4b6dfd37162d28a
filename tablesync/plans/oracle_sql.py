"""What the hub's reports and jobs return, stated as SQL over the same tables.

Each constant is a DuckDB query over views named after the hub's tables
(``mail_log``, ``copy_control``, ...). They are used to check the Spark jobs;
the jobs do not run them.
"""

from __future__ import annotations

MAIL_TARGET = "[replica].[dbo].[mail_log]"


def _name_part(col: str, from_right: int) -> str:
    """SQL for one part of an object name, counted from the right (1 = table)."""
    parts = (r"list_transform(regexp_extract_all({c}, '\[(?:[^\]]|\]\])*\]|[^.]+'), "
             r"lambda x: CASE WHEN x LIKE '[%]' THEN replace(x[2:length(x) - 1], ']]', ']') ELSE x END)"
             ).format(c=col)
    return f"({parts})[-{from_right}]"


def _db(col: str) -> str:
    return f"coalesce(nullif({_name_part(col, 3)}, ''), 'replica')"


# The stored watermark of the mail log replica, as an unsigned number.
_WATERMARK = (f"(SELECT CAST(watermark AS UBIGINT) FROM copy_control "
              f"WHERE target_table = '{MAIL_TARGET}')")

_COPIED = ["template_id", "registration_id", "country_code", "sender_address", "recipient_address",
           "subject", "sent_at", "delivery_status"]


def _merged_columns(alias_target: str, alias_change: str) -> str:
    cols = [f"{alias_target}.log_id"]
    for c in _COPIED:
        change = f"CAST({alias_change}.{c} AS BIGINT)" if c == "template_id" else f"{alias_change}.{c}"
        cols.append(f"CASE WHEN {alias_change}.log_id IS NULL THEN {alias_target}.{c} ELSE {change} END AS {c}")
    return ", ".join(cols)


_INSERTED = ("log_id, CAST(template_id AS BIGINT) AS template_id, registration_id, country_code, sender_address, "
             "recipient_address, subject, sent_at, delivery_status, CAST(NULL AS VARCHAR) AS local_note, "
             "CAST(NULL AS TIMESTAMP) AS copied_at")

# Replica after an incremental sync with deletes.
MAIL_LOG_INCREMENTAL_SYNC = f"""
WITH ch AS (SELECT * FROM mail_log WHERE row_version > {_WATERMARK}),
kept AS (SELECT * FROM mail_log_replica WHERE log_id IN (SELECT log_id FROM mail_log))
SELECT {_merged_columns('k', 'c')}, k.local_note, k.copied_at
FROM kept k LEFT JOIN ch c ON k.log_id = c.log_id
UNION ALL
SELECT {_INSERTED} FROM ch WHERE log_id NOT IN (SELECT log_id FROM mail_log_replica)
"""

# Replica after an incremental sync without deletes.
MAIL_LOG_INCREMENTAL_SYNC_KEEP_DELETES = MAIL_LOG_INCREMENTAL_SYNC.replace(
    "kept AS (SELECT * FROM mail_log_replica WHERE log_id IN (SELECT log_id FROM mail_log))",
    "kept AS (SELECT * FROM mail_log_replica)")

# Replica after the merge, each row marked updated, inserted or unchanged.
MAIL_LOG_UPSERT_WITH_ACTION = f"""
WITH ch AS (SELECT * FROM mail_log WHERE row_version > {_WATERMARK})
SELECT {_merged_columns('k', 'c')}, k.local_note, k.copied_at,
       CASE WHEN c.log_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM mail_log_replica k LEFT JOIN ch c ON k.log_id = c.log_id
UNION ALL
SELECT {_INSERTED}, 'inserted' FROM ch WHERE log_id NOT IN (SELECT log_id FROM mail_log_replica)
"""

# The replica after a full reload: the aligned source rows.
MAIL_LOG_ALIGNED_TO_REPLICA = f"SELECT {_INSERTED} FROM mail_log"

MAIL_LOG_CHANGES_SINCE_WATERMARK = f"SELECT * FROM mail_log WHERE row_version > {_WATERMARK}"

MAIL_LOG_DELETED_FROM_SOURCE = """
SELECT log_id, copied_at FROM mail_log_replica WHERE log_id NOT IN (SELECT log_id FROM mail_log)
"""

PASSWORD_RESET_MAILS = "SELECT log_id, template_id, sent_at FROM mail_log WHERE template_id = 104"

MAIL_LOG_PENDING_CHANGES = f"""
SELECT target_table, watermark,
       (SELECT count(*) FROM mail_log WHERE row_version > {_WATERMARK}) AS pending_rows,
       (SELECT max(row_version) FROM mail_log) AS high_mark,
       CAST(ceil((SELECT count(*) FROM mail_log WHERE row_version > {_WATERMARK}) / 10000.0) AS BIGINT) AS slices
FROM copy_control WHERE target_table = '{MAIL_TARGET}'
"""

MAIL_LOG_VERSION_SLICES = f"""
WITH p AS (SELECT row_version, row_number() OVER (ORDER BY row_version) AS rn
           FROM mail_log WHERE row_version > {_WATERMARK}),
s AS (SELECT CAST((rn - 1) // 10000 + 1 AS INTEGER) AS slice_no, count(*) AS row_count,
             max(row_version) AS top FROM p GROUP BY 1),
h AS (SELECT slice_no, CASE WHEN row_count = 10000 THEN top END AS high, row_count FROM s)
SELECT slice_no, coalesce(lag(high) OVER (ORDER BY slice_no), CAST({_WATERMARK} AS BIGINT)) AS low,
       high, row_count FROM h
"""

SOURCE_HIGH_WATER_MARKS = """
SELECT 'mail_log' AS table_name, 'row_version' AS version_column, max(row_version) AS high_mark FROM mail_log
UNION ALL SELECT 'mail_feed', 'row_version', max(row_version) FROM mail_feed
UNION ALL SELECT 'events', 'event_id', max(event_id) FROM events
"""
SOURCE_HIGH_WATER_MARKS = f"""
SELECT table_name, version_column, high_mark,
       CASE WHEN high_mark IS NOT NULL THEN '0x' || upper(lpad(hex(high_mark), 16, '0')) END AS watermark_hex
FROM ({SOURCE_HIGH_WATER_MARKS})
"""

# Per log_id, the feed row with the highest row version.
MAIL_FEED_LATEST_PER_KEY = """
SELECT log_id, template_id, registration_id, country_code, sender_address, recipient_address, subject,
       sent_at, delivery_status, workflow_id, row_version
FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY row_version DESC) AS rn FROM mail_feed)
WHERE rn = 1
"""

MAIL_FEED_LATEST_STILL_IN_SOURCE = f"""
SELECT * FROM ({MAIL_FEED_LATEST_PER_KEY}) WHERE log_id IN (SELECT log_id FROM mail_log)
"""

# The replica kept current from the feed, starting at its stored watermark.
MAIL_REPLICA_FROM_FEED = f"""
WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY row_version DESC) AS rn
                           FROM mail_feed WHERE row_version > {_WATERMARK}) WHERE rn = 1)
SELECT {_merged_columns('k', 'c')}, k.local_note, k.copied_at
FROM mail_log_replica k LEFT JOIN ch c ON k.log_id = c.log_id
UNION ALL
SELECT {_INSERTED} FROM ch WHERE log_id NOT IN (SELECT log_id FROM mail_log_replica)
"""

EVENTS_LATEST_PER_USER = """
SELECT user_id, event_id, ts, event_type, value, props
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS rn
      FROM events WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

MAIL_FEED_REPLAYS = """
SELECT log_id, row_version, count(*) AS deliveries FROM mail_feed GROUP BY 1, 2 HAVING count(*) > 1
"""

MAIL_FEED_LATE_ARRIVALS = """
SELECT DISTINCT a.log_id, a.row_version, a.captured_at,
       (SELECT max(b.row_version) FROM mail_feed b
        WHERE b.log_id = a.log_id AND b.captured_at < a.captured_at) AS newer_version
FROM mail_feed a
WHERE EXISTS (SELECT 1 FROM mail_feed b WHERE b.log_id = a.log_id AND b.row_version > a.row_version
              AND b.captured_at < a.captured_at)
"""

MAIL_REPLICA_KEY_DIFF = """
SELECT log_id, 'source_only' AS side FROM mail_log WHERE log_id NOT IN (SELECT log_id FROM mail_log_replica)
UNION ALL
SELECT log_id, 'replica_only' FROM mail_log_replica WHERE log_id NOT IN (SELECT log_id FROM mail_log)
"""

MAIL_REPLICA_VALUE_DIFF = "\nUNION ALL\n".join(
    f"SELECT s.log_id, '{c}' AS column_name FROM mail_log s JOIN mail_log_replica r ON s.log_id = r.log_id "
    f"WHERE {'CAST(s.template_id AS BIGINT)' if c == 'template_id' else 's.' + c} IS DISTINCT FROM r.{c}"
    for c in _COPIED)

MAIL_ORPHAN_ROWS = """
SELECT 'FK_mail_log_template' AS constraint_name, log_id, CAST(template_id AS VARCHAR) AS child_value
FROM mail_log WHERE template_id IS NOT NULL
  AND template_id NOT IN (SELECT template_id FROM mail_template WHERE template_id IS NOT NULL)
  AND EXISTS (SELECT 1 FROM fk_decl WHERE constraint_name = 'FK_mail_log_template' AND trusted)
UNION ALL
SELECT 'FK_mail_log_registration', log_id, CAST(registration_id AS VARCHAR)
FROM mail_log WHERE registration_id IS NOT NULL
  AND registration_id NOT IN (SELECT registration_id FROM registration WHERE registration_id IS NOT NULL)
  AND EXISTS (SELECT 1 FROM fk_decl WHERE constraint_name = 'FK_mail_log_registration' AND trusted)
"""

LINEITEM_KEY_VIOLATIONS = """
SELECT l_orderkey, l_linenumber, count(*) AS occurrences,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM lineitem GROUP BY 1, 2
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""

LINEITEM_COPY = "SELECT * FROM lineitem"

PART_CONFORMED = """
SELECT p_partkey, p_name, p_brand, p_type, CAST(p_size AS SMALLINT) AS p_size,
       CAST(round(p_retailprice, 2) AS DECIMAL(12,2)) AS p_retailprice
FROM part
"""


def _key_ranges(table: str, key: str, size: int) -> str:
    return f"""
SELECT CAST((rn - 1) // {size} + 1 AS INTEGER) AS batch_no, min({key}) AS min_key, max({key}) AS max_key,
       count(*) AS row_count
FROM (SELECT {key}, row_number() OVER (ORDER BY {key}) AS rn FROM {table}) GROUP BY 1
"""


ORDERS_KEY_RANGES = _key_ranges("orders", "o_orderkey", 200_000)
REGISTRATION_KEY_RANGES = _key_ranges("registration", "registration_id", 200_000)

# Log rows of one incremental sync with deletes.
MAIL_LOG_SYNC_AUDIT_ROWS = f"""
SELECT 'Del Incr' AS operation, '[MAILSRV01].[mailhub].[dbo].[mail_log]' AS source_table,
       '{MAIL_TARGET}' AS target_table,
       (SELECT count(*) FROM mail_log_replica WHERE log_id NOT IN (SELECT log_id FROM mail_log)) AS rows_affected
UNION ALL
SELECT 'Merge', '[MAILSRV01].[mailhub].[dbo].[mail_log]', '{MAIL_TARGET}',
       (SELECT count(*) FROM mail_log WHERE row_version > {_WATERMARK})
"""

MAIL_LOG_SYNC_THEN_COUNTS = f"""
WITH t AS ({MAIL_LOG_INCREMENTAL_SYNC})
SELECT '{MAIL_TARGET}' AS target_table, (SELECT count(*) FROM mail_log) AS source_count,
       (SELECT count(*) FROM t) AS target_count,
       (SELECT count(*) FROM mail_log) - (SELECT count(*) FROM t) AS difference
"""

MAIL_LOG_SYNC_OUTCOME = f"""
SELECT '{MAIL_TARGET}' AS target_table, 'INCREMENTAL' AS mode,
       (SELECT count(*) FROM mail_log_replica WHERE log_id NOT IN (SELECT log_id FROM mail_log)) AS rows_deleted,
       (SELECT count(*) FROM mail_log WHERE row_version > {_WATERMARK}) AS rows_affected,
       '0x' || upper(lpad(hex((SELECT max(row_version) FROM mail_log)), 16, '0')) AS new_watermark,
       true AS is_ok
"""

COPY_LOG_LAST_ERROR = """
SELECT target_table, log_id, logged_at, source_table, message
FROM (SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY logged_at DESC, log_id DESC) AS rn
      FROM copy_log WHERE operation = 'Error')
WHERE rn = 1
"""

COPY_LOG_DAILY_VOLUME = """
SELECT CAST(logged_at AS DATE) AS log_date, operation, count(*) AS steps,
       CAST(sum(rows_affected) AS BIGINT) AS total_rows, count(DISTINCT target_table) AS targets
FROM copy_log GROUP BY 1, 2
"""

COPY_LOG_HISTORY = """
SELECT target_table, operation, count(*) AS steps, CAST(sum(rows_affected) AS BIGINT) AS total_rows,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM copy_log GROUP BY 1, 2
"""

COPY_LOG_ERROR_RATES = """
SELECT target_table, count(*) AS steps, count(*) FILTER (WHERE operation = 'Error') AS errors,
       CAST(count(*) FILTER (WHERE operation = 'Error') AS DOUBLE) / count(*) AS error_share,
       max(CASE WHEN operation = 'Error' THEN logged_at END) AS last_error_at
FROM copy_log GROUP BY 1
"""

COPY_LOG_TIME_REGRESSIONS = """
SELECT log_id, target_table, operation, logged_at, latest_earlier_at
FROM (SELECT *, max(logged_at) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS latest_earlier_at FROM copy_log)
WHERE logged_at < latest_earlier_at
"""

CONTROL_COUNT_DRIFT = """
SELECT target_table, source_count, target_count,
       coalesce(source_count, 0) - coalesce(target_count, 0) AS difference
FROM copy_control
WHERE coalesce(source_count, 0) <> coalesce(target_count, 0)
  AND abs(coalesce(source_count, 0) - coalesce(target_count, 0)) / (coalesce(source_count, 0) + 0.1) > 0.002
"""

CONTROL_STALE_DATES = """
WITH m AS (SELECT min(CASE WHEN source_count IS NOT NULL THEN last_copy_at END) AS c,
                  min(last_count_at) AS n FROM copy_control)
SELECT 'Oldest Copy Date' AS date_name, c AS oldest_at FROM m
WHERE c < TIMESTAMP '2026-12-30 00:00:00' OR n < TIMESTAMP '2026-12-30 00:00:00'
UNION ALL
SELECT 'Oldest Count Date', n FROM m
WHERE c < TIMESTAMP '2026-12-30 00:00:00' OR n < TIMESTAMP '2026-12-30 00:00:00'
"""

CONTROL_RETRY_CANDIDATES = """
SELECT target_table, source_table, is_ok, message FROM copy_control WHERE is_ok IS NULL OR NOT is_ok
"""

_CONTROL_PARTS = f"""
SELECT target_table, source_table,
       nullif({_name_part('target_table', 4)}, '') AS target_server, {_db('target_table')} AS target_database,
       nullif({_name_part('target_table', 2)}, '') AS target_schema,
       nullif({_name_part('target_table', 1)}, '') AS target_name,
       nullif({_name_part('source_table', 4)}, '') AS source_server, {_db('source_table')} AS source_database,
       nullif({_name_part('source_table', 2)}, '') AS source_schema,
       nullif({_name_part('source_table', 1)}, '') AS source_name,
       use_incremental, last_copy_at, watermark, is_ok, message, source_count, target_count, last_count_at
FROM copy_control
"""

CONTROL_STATUS = f"SELECT * EXCLUDE (source_table) FROM ({_CONTROL_PARTS})"

# Control rows with lower-cased name parts of both sides.
_NAMED_CONTROL = f"""
SELECT *, lower(target_server) AS ts_l, lower(target_database) AS td_l,
       lower(source_server) AS ss_l, lower(source_database) AS sd_l
FROM ({_CONTROL_PARTS})
"""

_PAIRS = f"""
SELECT ts_l, td_l, ss_l, sd_l,
       coalesce(min(target_server), '') || '.' || min(target_database) || ' <= ' ||
       coalesce(min(source_server), '') || '.' || min(source_database) AS database_pair
FROM ({_NAMED_CONTROL}) WHERE source_table IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def _side(which: str) -> str:
    srv, db = ("ss_l", "sd_l") if which == "s" else ("ts_l", "td_l")
    return f"""
SELECT DISTINCT p.database_pair, c.schema_name || '.' || c.table_name AS tbl,
       lower(c.schema_name || '.' || c.table_name) AS tkey, c.column_name AS col, lower(c.column_name) AS ckey
FROM column_catalog c JOIN ({_PAIRS}) p
  ON lower(c.server) IS NOT DISTINCT FROM p.{srv} AND lower(c.database) = p.{db}
"""


DRIFT_TABLES = f"""
WITH s AS ({_side('s')}), t AS ({_side('t')})
SELECT DISTINCT database_pair, tbl AS source_table, CAST(NULL AS VARCHAR) AS source_col,
       CAST(NULL AS VARCHAR) AS target_table, CAST(NULL AS VARCHAR) AS target_col
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.database_pair = s.database_pair AND t.tkey = s.tkey)
UNION
SELECT DISTINCT database_pair, NULL, NULL, tbl, NULL
FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.database_pair = t.database_pair AND s.tkey = t.tkey)
"""

DRIFT_COLUMNS = f"""
WITH s AS ({_side('s')}), t AS ({_side('t')}),
both_sides AS (SELECT DISTINCT s.database_pair, s.tkey FROM s JOIN t
               ON s.database_pair = t.database_pair AND s.tkey = t.tkey)
SELECT DISTINCT s.database_pair, s.tbl AS source_table, s.col AS source_col,
       CAST(NULL AS VARCHAR) AS target_table, CAST(NULL AS VARCHAR) AS target_col
FROM s JOIN both_sides b ON s.database_pair = b.database_pair AND s.tkey = b.tkey
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.database_pair = s.database_pair AND t.tkey = s.tkey AND t.ckey = s.ckey)
UNION
SELECT DISTINCT t.database_pair, NULL, NULL, t.tbl, t.col
FROM t JOIN both_sides b ON t.database_pair = b.database_pair AND t.tkey = b.tkey
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.database_pair = t.database_pair AND s.tkey = t.tkey AND s.ckey = t.ckey)
"""

_CURRENT_DRIFT = f"SELECT * FROM ({DRIFT_TABLES}) UNION SELECT * FROM ({DRIFT_COLUMNS})"

_MATCH = " AND ".join(f"lower(d.{c}) IS NOT DISTINCT FROM lower(i.{c})"
                      for c in ("database_pair", "source_table", "source_col", "target_table", "target_col"))

DRIFT_UNACCEPTED = f"""
SELECT * FROM ({_CURRENT_DRIFT}) d
WHERE NOT EXISTS (SELECT 1 FROM drift_ignore i WHERE {_MATCH})
"""

DRIFT_IGNORES_UNUSED = f"""
SELECT DISTINCT * FROM drift_ignore i
WHERE NOT EXISTS (SELECT 1 FROM ({_CURRENT_DRIFT}) d WHERE {_MATCH})
"""

DRIFT_IGNORE_ACCEPTED = f"""
SELECT database_pair, source_table, source_col, target_table, target_col FROM drift_ignore
UNION ALL SELECT * FROM ({DRIFT_UNACCEPTED})
"""

DRIFT_SUMMARY = f"""
SELECT database_pair,
       count(*) FILTER (WHERE source_table IS NOT NULL AND source_col IS NULL) AS source_tables,
       count(*) FILTER (WHERE target_table IS NOT NULL AND target_col IS NULL) AS target_tables,
       count(*) FILTER (WHERE source_col IS NOT NULL) AS source_columns,
       count(*) FILTER (WHERE target_col IS NOT NULL) AS target_columns
FROM ({DRIFT_UNACCEPTED}) GROUP BY 1
"""

def _control_table_columns(which: str) -> str:
    """Catalog columns of the source (s) or target (t) table of each control row."""
    srv = "source_server" if which == "s" else "target_server"
    db = "source_database" if which == "s" else "target_database"
    sch = "source_schema" if which == "s" else "target_schema"
    tbl = "source_name" if which == "s" else "target_name"
    return f"""
SELECT DISTINCT n.target_table, lower(c.column_name) AS column_key, c.column_name, c.data_type,
       c.is_computed, c.is_key
FROM ({_CONTROL_PARTS}) n JOIN column_catalog c
  ON lower(n.{srv}) IS NOT DISTINCT FROM lower(c.server) AND lower(n.{db}) = lower(c.database)
 AND lower(n.{sch}) IS NOT DISTINCT FROM lower(c.schema_name) AND lower(n.{tbl}) = lower(c.table_name)
WHERE n.source_table IS NOT NULL
"""


CONTROL_SYNC_MODES = f"""
WITH cols AS ({_control_table_columns('s')}),
per AS (SELECT target_table, count(DISTINCT CASE WHEN is_key THEN column_key END) AS keys,
               bool_or(is_key AND lower(data_type) IN ('xml', 'geography', 'geometry', 'hierarchyid')) AS text_key,
               bool_or(lower(data_type) = 'timestamp') AS has_version
        FROM cols GROUP BY 1)
SELECT c.target_table,
       CASE WHEN p.keys IS NULL THEN NULL
            WHEN p.keys = 1 AND NOT p.text_key AND p.has_version AND coalesce(c.use_incremental, false)
                 AND c.watermark IS NOT NULL THEN 'INCREMENTAL'
            WHEN p.keys = 1 AND NOT p.text_key THEN 'BATCH'
            ELSE 'SIMPLE' END AS mode
FROM copy_control c LEFT JOIN per p ON c.target_table = p.target_table
WHERE c.source_table IS NOT NULL
"""

CONTROL_COPY_COLUMN_PLAN = f"""
WITH s AS (SELECT target_table, column_key, min(data_type) AS s_type, bool_or(is_computed) AS s_computed
           FROM ({_control_table_columns('s')}) GROUP BY 1, 2),
t AS (SELECT target_table, column_key, min(data_type) AS t_type, bool_or(is_computed) AS t_computed
      FROM ({_control_table_columns('t')}) GROUP BY 1, 2),
both_tables AS (SELECT DISTINCT s.target_table FROM s JOIN (SELECT DISTINCT target_table FROM t) t2
                ON s.target_table = t2.target_table),
j AS (SELECT coalesce(s.target_table, t.target_table) AS target_table,
             coalesce(s.column_key, t.column_key) AS column_key, s_type, s_computed, t_type, t_computed
      FROM (SELECT * FROM s WHERE target_table IN (SELECT target_table FROM both_tables)) s
      FULL OUTER JOIN (SELECT * FROM t WHERE target_table IN (SELECT target_table FROM both_tables)) t
      ON s.target_table = t.target_table AND s.column_key = t.column_key)
SELECT target_table, column_key,
       CASE WHEN s_type IS NOT NULL AND t_type IS NOT NULL AND t_computed THEN 'not_writable'
            WHEN s_type IS NOT NULL AND t_type IS NOT NULL THEN 'copied'
            WHEN s_type IS NOT NULL AND s_computed THEN 'not_writable'
            WHEN s_type IS NOT NULL THEN 'source_only'
            ELSE 'target_only' END AS role,
       s_type AS source_type, t_type AS target_type
FROM j
"""

DRIFT_SYNC_CANDIDATES = f"""
WITH s AS ({_side('s')}), t AS ({_side('t')}), p AS ({_PAIRS}),
reg AS (SELECT DISTINCT p.database_pair, lower(n.target_schema || '.' || n.target_name) AS tkey
        FROM ({_NAMED_CONTROL}) n JOIN p ON n.ts_l IS NOT DISTINCT FROM p.ts_l AND n.td_l = p.td_l)
SELECT DISTINCT t.database_pair, t.tbl AS target_table,
       EXISTS (SELECT 1 FROM reg WHERE reg.database_pair = t.database_pair AND reg.tkey = t.tkey) AS registered
FROM t WHERE EXISTS (SELECT 1 FROM s WHERE s.database_pair = t.database_pair AND s.tkey = t.tkey)
"""

RECONCILED_MAIL_COUNTS = f"""
WITH n AS (SELECT * FROM ({_CONTROL_PARTS}) WHERE lower(source_server) = 'mailsrv01')
SELECT target_table, source_table,
       CASE lower(source_name) WHEN 'mail_log' THEN (SELECT count(*) FROM mail_log)
                               WHEN 'registration' THEN (SELECT count(*) FROM registration)
                               WHEN 'mail_template' THEN (SELECT count(*) FROM mail_template) END AS source_count,
       CASE WHEN lower(target_database) = 'replica' AND lower(target_schema) = 'dbo'
                 AND lower(target_name) = 'mail_log' THEN (SELECT count(*) FROM mail_log_replica) END AS target_count,
       TIMESTAMP '2027-01-01 00:00:00' AS last_count_at
FROM n
"""

# Alerts are judged on counts taken first.
ALERT_DIGEST_SUBJECTS = f"""
WITH fresh AS ({RECONCILED_MAIL_COUNTS}),
counted_control AS (
    SELECT c.target_table, c.last_copy_at,
           CASE WHEN f.target_table IS NULL THEN c.source_count ELSE f.source_count END AS source_count,
           CASE WHEN f.target_table IS NULL THEN c.target_count ELSE f.target_count END AS target_count,
           coalesce(f.last_count_at, c.last_count_at) AS last_count_at
    FROM copy_control c LEFT JOIN fresh f ON c.target_table = f.target_table),
counts AS (SELECT 'counts' AS section, target_table AS subject FROM ({CONTROL_COUNT_DRIFT.replace('copy_control', 'counted_control')})),
stale AS (SELECT 'stale' AS section, date_name AS subject FROM ({CONTROL_STALE_DATES.replace('copy_control', 'counted_control')})),
sch AS (SELECT 'schema' AS section,
               database_pair || ' ' || CASE WHEN target_table IS NULL THEN concat_ws('.', source_table, source_col)
                                            ELSE concat_ws('.', target_table, target_col) END AS subject
        FROM ({DRIFT_UNACCEPTED})),
r AS (SELECT * FROM counts UNION ALL SELECT * FROM stale UNION ALL SELECT * FROM sch)
SELECT section, count(*) AS findings, string_agg(subject, '; ' ORDER BY subject) AS digest
FROM r GROUP BY 1
"""

SYNC_ALL_MAIL_TARGETS = f"""
SELECT target_table,
       CASE WHEN target_table = '{MAIL_TARGET}' THEN 'INCREMENTAL' END AS mode,
       CASE WHEN target_table = '{MAIL_TARGET}' THEN
            (SELECT count(*) FROM mail_log WHERE row_version > {_WATERMARK}) END AS rows_affected,
       target_table = '{MAIL_TARGET}' AS is_ok
FROM ({_CONTROL_PARTS}) WHERE lower(source_server) = 'mailsrv01'
"""

# Shared tables copied into replicas: mode by declared key, rows written.
SHARED_TABLES_SYNC = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{mode}' AS mode, count(*) AS rows_written, true AS is_ok FROM {t}"
    for t, mode in [("region", "BATCH"), ("nation", "BATCH"), ("customer", "BATCH"), ("supplier", "BATCH"),
                    ("part", "BATCH"), ("orders", "BATCH"), ("lineitem", "SIMPLE")])

# Declared foreign keys as (name, child table, child columns, parent table, parent columns).
_FOREIGN_KEYS = [
    ("FK_orders_customer", "orders", ["o_custkey"], "customer", ["c_custkey"]),
    ("FK_customer_nation", "customer", ["c_nationkey"], "nation", ["n_nationkey"]),
    ("FK_nation_region", "nation", ["n_regionkey"], "region", ["r_regionkey"]),
    ("FK_lineitem_orders", "lineitem", ["l_orderkey"], "orders", ["o_orderkey"]),
    ("FK_lineitem_part", "lineitem", ["l_partkey"], "part", ["p_partkey"]),
    ("FK_lineitem_supplier", "lineitem", ["l_suppkey"], "supplier", ["s_suppkey"]),
    ("FK_mail_log_template", "mail_log", ["template_id"], "mail_template", ["template_id"]),
    ("FK_mail_log_registration", "mail_log", ["registration_id"], "registration", ["registration_id"]),
    ("FK_mail_log_reg_country", "mail_log", ["registration_id", "country_code"], "registration",
     ["registration_id", "country_code"]),
    ("FK_mail_replica_template", "mail_log_replica", ["template_id"], "mail_template", ["template_id"]),
    ("fk_Mail_Feed_Log", "mail_feed", ["log_id"], "mail_log", ["log_id"]),
]


def _orphan_count(name: str, child: str, child_cols: list[str], parent: str, parent_cols: list[str]) -> str:
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in child_cols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(child_cols, parent_cols))
    return (f"SELECT '{name}' AS constraint_name, '{child}' AS child_table, '{parent}' AS parent_table, "
            f"(SELECT count(*) FROM {child} c WHERE {present} "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})) AS orphan_rows "
            f"WHERE EXISTS (SELECT 1 FROM fk_decl WHERE constraint_name = '{name}' AND trusted)")


FOREIGN_KEY_ORPHAN_COUNTS = "\nUNION ALL\n".join(_orphan_count(*fk) for fk in _FOREIGN_KEYS)

REPLICA_LAG_BY_TARGET = f"""
SELECT target_table, last_copy_at,
       (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_copy_at)) / 3600000000.0 AS hours_since_copy,
       watermark,
       CASE WHEN lower(source_table) = lower('[MAILSRV01].[mailhub].[dbo].[mail_log]') AND watermark IS NOT NULL
            THEN (SELECT count(*) FROM mail_log WHERE row_version > CAST(copy_control.watermark AS UBIGINT))
       END AS pending_rows
FROM copy_control
"""

CONTROL_STALE_TARGETS = """
SELECT target_table, source_table, last_copy_at,
       (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_copy_at)) / 86400000000.0 AS days_since_copy,
       is_ok
FROM copy_control
WHERE source_table IS NOT NULL
  AND (last_copy_at IS NULL OR last_copy_at < TIMESTAMP '2026-12-30 00:00:00')
"""

# The synced replica with its own defaults on new rows, and two computed columns on all.
MAIL_LOG_SYNC_WITH_DEFAULTS = f"""
WITH s AS ({MAIL_LOG_INCREMENTAL_SYNC}),
d AS (SELECT s.* REPLACE (CASE WHEN r.log_id IS NULL THEN 'new' ELSE s.local_note END AS local_note,
                          CASE WHEN r.log_id IS NULL THEN TIMESTAMP '2027-01-01' ELSE s.copied_at END AS copied_at)
      FROM s LEFT JOIN mail_log_replica r ON s.log_id = r.log_id)
SELECT *, CAST(sent_at AS DATE) AS sent_on, delivery_status || ': ' || local_note AS status_note FROM d
"""

# The replica brought in line with its source, and what happened to each row.
MAIL_REPLICA_REPAIRED = f"""
SELECT m.log_id, CAST(m.template_id AS BIGINT), {', '.join(f'm.{c}' for c in _COPIED[1:])}, r.local_note, r.copied_at,
       CASE WHEN r.log_id IS NULL THEN 'inserted'
            WHEN {' OR '.join(f'm.{c} IS DISTINCT FROM r.{c}' for c in _COPIED)} THEN 'corrected'
            ELSE 'untouched' END AS action
FROM mail_log m LEFT JOIN mail_log_replica r ON m.log_id = r.log_id
"""

MAIL_FEED_HISTORY = """
WITH v AS (SELECT DISTINCT ON (log_id, row_version) * FROM mail_feed),
n AS (SELECT *, lead(row_version) OVER (PARTITION BY log_id ORDER BY row_version) AS next_version FROM v)
SELECT log_id, row_version, next_version,
       CASE WHEN next_version IS NOT NULL THEN 'superseded'
            WHEN log_id IN (SELECT log_id FROM mail_log) THEN 'current' ELSE 'deleted' END AS state,
       template_id, registration_id, country_code, sender_address, recipient_address, subject, sent_at,
       delivery_status, workflow_id, captured_at
FROM n
"""

# The replica of undelivered mail after a sync from a view of undelivered mail.
UNDELIVERED_MAIL_SYNC = f"""
WITH v AS (SELECT * FROM mail_log WHERE delivery_status IN ('queued', 'bounced', 'failed')),
r AS (SELECT * FROM mail_log_replica WHERE delivery_status IN ('queued', 'bounced', 'failed')),
ch AS (SELECT * FROM v WHERE row_version > {_WATERMARK}),
kept AS (SELECT * FROM r WHERE log_id IN (SELECT log_id FROM v))
SELECT {_merged_columns('k', 'c')}, k.local_note, k.copied_at
FROM kept k LEFT JOIN ch c ON k.log_id = c.log_id
UNION ALL
SELECT {_INSERTED} FROM ch WHERE log_id NOT IN (SELECT log_id FROM r)
"""

# Rows whose copied values differ before and after an incremental sync with deletes.
MAIL_REPLICA_CHANGES = f"""
WITH n AS ({MAIL_LOG_INCREMENTAL_SYNC}),
d AS (SELECT coalesce(o.log_id, n.log_id) AS log_id,
             CASE WHEN o.log_id IS NULL THEN 'insert' WHEN n.log_id IS NULL THEN 'delete' ELSE 'update' END AS change,
             list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COPIED)}],
                         lambda x: x IS NOT NULL) AS differing, {', '.join(f'n.{c}' for c in _COPIED)}
      FROM mail_log_replica o FULL JOIN n ON o.log_id = n.log_id)
SELECT log_id, change, CASE WHEN change = 'update' THEN differing END AS changed_columns, {', '.join(_COPIED)}
FROM d WHERE change <> 'update' OR len(differing) > 0
"""

# The replica with the source's workflow_id after an incremental sync without deletes.
MAIL_REPLICA_WITH_WORKFLOW = f"""
SELECT r.*, m.workflow_id FROM ({MAIL_LOG_INCREMENTAL_SYNC_KEEP_DELETES}) r LEFT JOIN mail_log m ON r.log_id = m.log_id
"""
