"""DuckDB statements of what the operational-table and request jobs return,
over the input tables registered as views under their names.  Tests compare
the Spark jobs with them."""

LIST_RECORDS_SQL = "SELECT id, description, done, due, start, title FROM todo_rows"

IS_STORE_EMPTY_SQL = "SELECT count(*) = 0 AS empty FROM todo_rows"

DERIVE_DONE_SQL = """SELECT id,
  CASE WHEN start IS NOT NULL AND due IS NOT NULL THEN start < due ELSE done END AS done
FROM todo_rows"""

FORMAT_DATES_SQL = """SELECT id, strftime(start, '%Y-%m-%d') AS start_text, strftime(due, '%Y-%m-%d') AS due_text
FROM todo_rows"""

DUE_DATE_GROUPS_FROM_ROWS_SQL = """SELECT strftime(due, '%Y-%m-%d') AS due_date, list(id ORDER BY id) AS ids
FROM todo_rows WHERE due IS NOT NULL GROUP BY 1"""

# Blank: null, or only characters U+0000 to U+0020.
_BLANK_TITLE = r"(title IS NULL OR NOT regexp_matches(title, '[^\x00-\x20]'))"
_BLANK_DESCRIPTION = r"(description IS NULL OR NOT regexp_matches(description, '[^\x00-\x20]'))"

VALIDATE_ROWS_SQL = f"""SELECT id, list_filter([
    CASE WHEN {_BLANK_TITLE} THEN 'blank_title' END,
    CASE WHEN {_BLANK_DESCRIPTION} THEN 'blank_description' END], lambda x: x IS NOT NULL) AS reasons
FROM todo_rows WHERE {_BLANK_TITLE} OR {_BLANK_DESCRIPTION}"""


def _dump_text(col: str) -> str:
    escaped = f"replace(replace(replace(replace({col}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"
    return f"coalesce({escaped}, '\\N')"


EXPORT_DUMP_SQL = f"""SELECT concat_ws(chr(9),
    CAST(id AS VARCHAR),
    {_dump_text('description')},
    coalesce(CASE WHEN done THEN 't' WHEN NOT done THEN 'f' END, '\\N'),
    coalesce(strftime(due, '%Y-%m-%d'), '\\N'),
    coalesce(strftime(start, '%Y-%m-%d'), '\\N'),
    {_dump_text('title')}) AS line
FROM todo_rows"""


def _undump_text(f: str) -> str:
    pieces = f"string_split({f}, '\\\\')"
    unescaped = (
        f"list_transform({pieces}, lambda p: replace(replace(replace(p, '\\t', chr(9)), '\\n', chr(10)), '\\r', chr(13)))"
    )
    return f"CASE WHEN {f} <> '\\N' THEN array_to_string({unescaped}, '\\') END"


def _undump_date(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({f} AS DATE) END"


LOAD_DUMP_SQL = f"""WITH d AS (
  SELECT line_id, string_split(value, chr(9)) AS f FROM todo_dump_lines WHERE regexp_matches(value, '^[0-9]')
)
SELECT line_id,
       TRY_CAST({_undump_text('f[1]')} AS BIGINT) AS id,
       {_undump_text('f[2]')} AS description,
       CASE WHEN f[3] IN ('t', 'true') THEN true WHEN f[3] IN ('f', 'false') THEN false END AS done,
       {_undump_date('f[4]')} AS due,
       {_undump_date('f[5]')} AS start,
       {_undump_text('f[6]')} AS title
FROM d WHERE len(f) = 6"""

_ITEM_REQUESTS = """SELECT request_id, TRY_CAST(substr(path, 7) AS BIGINT) AS id FROM todo_requests
  WHERE method = '{method}' AND regexp_full_match(path, '/todo/[0-9]+')"""

FIND_BY_KEY_SQL = f"""WITH g AS ({_ITEM_REQUESTS.format(method='GET')})
SELECT g.request_id, g.id, t.id IS NOT NULL AS found, t.title, t.description, t.done, t.start, t.due
FROM g LEFT JOIN todo_rows t ON g.id = t.id WHERE g.id IS NOT NULL"""

DELETE_BY_KEY_SQL = f"""WITH d AS ({_ITEM_REQUESTS.format(method='DELETE')})
SELECT id, description, done, due, start, title FROM todo_rows
WHERE id NOT IN (SELECT id FROM d WHERE id IS NOT NULL)"""

# A cleared text table keeps its columns and holds no rows.
CLEARED_TEXT_TABLE_SQL = """SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS description,
       CAST(NULL AS VARCHAR) AS done, CAST(NULL AS DATE) AS due, CAST(NULL AS DATE) AS startdate,
       CAST(NULL AS VARCHAR) AS title
WHERE false"""

# A lossless dump round trip leaves no surplus row on either side.
DUMP_ROUND_TRIP_DIFF_SQL = """SELECT CAST(NULL AS VARCHAR) AS side, id, description, done, due, start, title,
       CAST(NULL AS BIGINT) AS surplus
FROM todo_rows WHERE false"""
