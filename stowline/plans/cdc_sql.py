"""DuckDB statements of what the change-capture jobs return, over the input
tables registered as views under their names.  Tests compare the Spark jobs
with them."""

# Flattened change events, one per distinct (topic, partition, offset),
# tombstones dropped, with source schema and server for filtering and routing.
CHANGE_ROWS_CTE = r"""
ev AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM todo_changes WHERE value IS NOT NULL
), env AS (
  SELECT topic, "partition", "offset", json_extract(value, '$.payload') AS p FROM ev
), img AS (
  SELECT topic, "partition", "offset", p->>'op' AS op,
         CASE WHEN p->>'op' = 'd' THEN p->'before' ELSE p->'after' END AS r,
         p->'source' AS src
  FROM env
), changes AS (
  SELECT topic, "partition", "offset",
         CAST(r->>'id' AS BIGINT) AS id,
         r->>'title' AS title,
         r->>'description' AS description,
         CAST(r->>'done' AS BOOLEAN) AS done,
         CAST(DATE '1970-01-01' + CAST(r->>'due' AS INTEGER) AS DATE) AS due,
         CAST(DATE '1970-01-01' + CAST(r->>'start' AS INTEGER) AS DATE) AS start,
         CAST(r->>'priority' AS INTEGER) AS priority,
         op AS __op,
         src->>'table' AS __table,
         CAST(src->>'ts_ms' AS BIGINT) AS __source_ts_ms,
         src->>'db' AS __db,
         op = 'd' AS __deleted,
         CAST(src->>'lsn' AS BIGINT) AS __lsn,
         src->>'schema' AS __schema,
         src->>'name' AS __server
  FROM img
)"""

MIRROR_COLUMNS = (
    "id, title, description, done, due, start, priority, "
    "__op, __table, __source_ts_ms, __db, __deleted, __lsn"
)

MIRROR_CTE = f"""{CHANGE_ROWS_CTE}, mirror AS (
  SELECT {MIRROR_COLUMNS} FROM changes WHERE __schema = 'public'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __lsn DESC) = 1
)"""

CHANGE_LOG_SQL = f"WITH {CHANGE_ROWS_CTE} SELECT {MIRROR_COLUMNS} FROM changes WHERE __schema = 'public'"

MIRROR_SQL = f"WITH {MIRROR_CTE} SELECT * FROM mirror"

LIVE_ROWS_SQL = (
    f"WITH {MIRROR_CTE} SELECT id, title, description, done, due, start, priority FROM mirror WHERE NOT __deleted"
)

DELETED_ROWS_SQL = f"WITH {MIRROR_CTE} SELECT id, __source_ts_ms, __lsn FROM mirror WHERE __deleted"

MIRROR_FROM_SNAPSHOT_SQL = f"""WITH {CHANGE_ROWS_CTE}, seeded AS (
  SELECT id, title, description, done, due, start, CAST(NULL AS INTEGER) AS priority,
         'r' AS __op, 'todos' AS __table, CAST(NULL AS BIGINT) AS __source_ts_ms, 'postgres' AS __db,
         false AS __deleted, CAST(NULL AS BIGINT) AS __lsn
  FROM todo_rows
  UNION ALL
  SELECT {MIRROR_COLUMNS} FROM changes WHERE __schema = 'public'
)
SELECT * FROM seeded
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY __source_ts_ms DESC NULLS LAST, __lsn DESC NULLS LAST) = 1"""

ROUTED_TABLES_SQL = f"""WITH {CHANGE_ROWS_CTE}
SELECT 'debezium.debeziumcdc_' || __server || '_' || __schema || '_' || __table AS destination, {MIRROR_COLUMNS}
FROM changes
QUALIFY row_number() OVER (
  PARTITION BY destination, id ORDER BY __source_ts_ms DESC, __lsn DESC) = 1"""

OUT_OF_ORDER_SQL = f"""WITH {CHANGE_ROWS_CTE}, pub AS (SELECT * FROM changes WHERE __schema = 'public')
SELECT c.id, c.__lsn, c.__op, c.__source_ts_ms, c."partition", c."offset", max(e.__lsn) AS newer_lsn
FROM pub c JOIN pub e
  ON e.id = c.id AND e.topic = c.topic AND e."partition" = c."partition" AND e."offset" < c."offset"
 AND (e.__source_ts_ms > c.__source_ts_ms OR (e.__source_ts_ms = c.__source_ts_ms AND e.__lsn > c.__lsn))
GROUP BY c.id, c.__lsn, c.__op, c.__source_ts_ms, c."partition", c."offset\""""

DUE_DATE_GROUPS_FROM_MIRROR_SQL = f"""WITH {MIRROR_CTE}
SELECT strftime(due, '%Y-%m-%d') AS due_date, list(id ORDER BY id) AS ids
FROM mirror WHERE NOT __deleted AND due IS NOT NULL GROUP BY 1"""

MIRROR_COPY_SQL = f"""WITH {MIRROR_CTE}
SELECT id, description, CAST(done AS VARCHAR) AS done, CAST(NULL AS DATE) AS due,
       CAST(NULL AS DATE) AS startdate, title
FROM mirror"""

RECONCILE_SQL = f"""WITH {MIRROR_CTE}, live AS (SELECT * FROM mirror WHERE NOT __deleted), j AS (
  SELECT coalesce(l.id, t.id) AS id, l.id IS NOT NULL AS in_m, t.id IS NOT NULL AS in_t,
         list_filter([
           CASE WHEN l.description IS DISTINCT FROM t.description THEN 'description' END,
           CASE WHEN l.done IS DISTINCT FROM t.done THEN 'done' END,
           CASE WHEN l.due IS DISTINCT FROM t.due THEN 'due' END,
           CASE WHEN l.start IS DISTINCT FROM t.start THEN 'start' END,
           CASE WHEN l.title IS DISTINCT FROM t.title THEN 'title' END], lambda x: x IS NOT NULL) AS diffs
  FROM live l FULL OUTER JOIN todo_rows t ON l.id = t.id
)
SELECT id,
       CASE WHEN NOT in_t THEN 'only_mirror' WHEN NOT in_m THEN 'only_table' ELSE 'differs' END AS status,
       CASE WHEN in_m AND in_t THEN diffs END AS diff_columns
FROM j WHERE NOT in_m OR NOT in_t OR len(diffs) > 0"""

SCHEMA_HISTORY_SQL = """WITH ev AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM todo_changes WHERE value IS NOT NULL
), s AS (
  SELECT json_extract_string(value, '$.payload.source.schema') AS source_schema,
         json_extract_string(value, '$.payload.source.table') AS source_table,
         CAST(json_extract_string(value, '$.payload.source.ts_ms') AS BIGINT) AS ts,
         CAST(json_extract(value, '$.schema.fields') AS JSON[]) AS vf,
         CAST(json_extract(key, '$.schema.fields') AS JSON[]) AS kf
  FROM ev
), c AS (
  SELECT source_schema, source_table, ts,
         list_transform(
           CAST(json_extract(list_filter(vf, lambda f: json_extract_string(f, '$.field') IN ('after', 'before'))[1], '$.fields') AS JSON[]),
           lambda f: json_extract_string(f, '$.field')) AS columns,
         list_transform(kf, lambda f: json_extract_string(f, '$.field')) AS key_columns
  FROM s
)
SELECT source_schema, source_table, columns, min(key_columns) AS key_columns,
       min(ts) AS first_ts_ms, max(ts) AS last_ts_ms, count(*) AS events
FROM c GROUP BY source_schema, source_table, columns"""

REGISTERED_TABLE_COUNTS_SQL = f"""WITH {MIRROR_CTE}
SELECT 'spark_messages' AS table_name, count(*) AS row_count FROM todo_messages
UNION ALL SELECT 'spark_todos', count(*) FROM todo_messages
UNION ALL SELECT 'debezium_todos', count(*) FROM mirror"""
