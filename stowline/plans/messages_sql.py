"""DuckDB statements of what the message-key jobs return, over the input
tables registered as views under their names.  Tests compare the Spark jobs
with them."""

# An 8-byte key read as an unsigned number, then moved to the signed range.
DECODE_KEYS_SQL = """SELECT "partition", "offset",
       CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS id,
       CASE WHEN key IS NULL THEN 'null' WHEN octet_length(key) = 8 THEN 'ok' ELSE 'bad_length' END AS key_status
FROM (SELECT *, CASE WHEN octet_length(key) = 8 THEN CAST('0x' || hex(key) AS UBIGINT) END AS u FROM todo_messages)"""

ENCODE_KEYS_SQL = "SELECT id, unhex(lpad(hex(id), 16, '0')) AS key FROM todo_rows"

# A key as text: an 8-byte key as its signed number, any other key as UTF-8.
_SIGNED_KEY = """CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT)"""
_KEYED = """(SELECT *, CASE WHEN octet_length(key) = 8 THEN CAST('0x' || hex(key) AS UBIGINT) END AS u FROM todo_messages)"""
_KEY_TEXT = f"CASE WHEN octet_length(key) = 8 THEN CAST({_SIGNED_KEY} AS VARCHAR) ELSE decode(key) END"

RAW_MESSAGES_SQL = f"SELECT {_KEY_TEXT} AS key, decode(value) AS value FROM {_KEYED}"

RELAYED_MESSAGES_SQL = f"SELECT key, value, 'todo_streamed' AS topic FROM ({RAW_MESSAGES_SQL})"

SPLIT_FRAGMENTS_SQL = f"""SELECT id, p[1] AS title, p[2] AS description, p[3] AS done, p[4] AS due, p[5] AS startdate
FROM (SELECT {_KEY_TEXT} AS id, string_split(decode(value), ',') AS p FROM {_KEYED})"""
