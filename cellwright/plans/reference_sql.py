"""Independent SQL statements of what the queries return, for cross-checking in DuckDB.

Each constant is one SELECT over the tables registered as views under their
names. They restate the rules plainly (no Spark code involved), so agreement
between the two engines is evidence for both.
"""

from __future__ import annotations

# Text trimmed of characters up to U+0020, then read as a signed 32-bit integer.
def _whole(x: str) -> str:
    body = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({body}, '[+-]?[0-9]+') "
            f"THEN try_cast({body} AS INTEGER) END)")


def _decode(x: str, prefix: str) -> str:
    return _whole(f"replace({x}, '{prefix}', '')")


_BEHAVIOR_PARSED = """
behavior_distinct AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM behavior_messages
), behavior_text AS (
  SELECT *, try(decode(value)) AS txt FROM behavior_distinct
), behavior_parsed AS (
  SELECT topic, "partition", "offset", string_split(txt, chr(1)) AS parts,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN len(string_split(txt, chr(1))) <> 4 THEN 'field_count' END AS reject_reason
  FROM behavior_text
), behavior_fields AS (
  SELECT topic, "partition", "offset",
    CASE WHEN reject_reason IS NULL THEN parts[1] END AS uid,
    CASE WHEN reject_reason IS NULL THEN parts[2] END AS behavior,
    CASE WHEN reject_reason IS NULL THEN parts[3] END AS aid,
    CASE WHEN reject_reason IS NULL THEN parts[4] END AS time,
    reject_reason
  FROM behavior_parsed
)"""

_MESSAGE_RATINGS = _BEHAVIOR_PARSED + f""", message_ratings AS (
  SELECT * FROM (
    SELECT topic, "partition", "offset", {_decode('uid', 'U')} AS "user",
           {_decode('aid', 'D')} AS item, {_whole('behavior')} AS rating
    FROM behavior_fields WHERE reject_reason IS NULL)
  WHERE "user" IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL
)"""

BEHAVIOR_PARSE_SQL = f"WITH {_BEHAVIOR_PARSED} SELECT * FROM behavior_fields"

BEHAVIOR_REJECT_COUNTS_SQL = f"""WITH {_BEHAVIOR_PARSED}
SELECT reject_reason, count(*) AS messages FROM behavior_fields
WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

MESSAGE_RATINGS_SQL = f"WITH {_MESSAGE_RATINGS} SELECT * FROM message_ratings"

RAW_USER_ACTIVITY_SQL = f"""WITH {_MESSAGE_RATINGS}
SELECT "user", count(*) AS events FROM message_ratings GROUP BY "user\""""

RAW_TOP_USERS_SQL = f"""WITH {_MESSAGE_RATINGS}, activity AS (
  SELECT "user", count(*) AS events FROM message_ratings GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY events DESC, "user") AS INTEGER) AS rank, "user", events
FROM activity ORDER BY events DESC, "user" LIMIT 1000"""

USER_ITEM_COUNTS_SQL = f"""WITH {_MESSAGE_RATINGS}
SELECT "user", item, count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS total
FROM message_ratings GROUP BY "user", item"""

DUPLICATE_DELIVERIES_SQL = """
SELECT value, count(*) AS "rows",
       count(DISTINCT (topic, "partition", "offset")) AS messages,
       min(publish_ts) AS first_ts, max(publish_ts) AS last_ts
FROM behavior_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) > 1"""

SEQUENCE_ROWKEY_SQL = f"""WITH {_BEHAVIOR_PARSED}
SELECT topic, "partition", "offset",
       row_number() OVER (ORDER BY topic, "partition", "offset") - 1 AS seq,
       CAST(row_number() OVER (ORDER BY topic, "partition", "offset") - 1 AS VARCHAR) AS rowkey
FROM behavior_fields WHERE reject_reason IS NULL"""

# Unicode whitespace as Python's str.strip() sees it.
_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


BEHAVIOR_REPLAY_SQL = f"""
SELECT filename, line_no, {_strip('line')} AS value FROM behavior_log_lines"""

SENSOR_FILE_SCAN_SQL = f"""
SELECT * FROM (SELECT filename, line_no, {_strip('line')} AS line FROM sensor_file_lines)
WHERE line <> ''"""

_LATEST = """latest AS (
  SELECT tablename, rowkey, family, qualifier,
         arg_max(value, version) AS value, max(version) AS version
  FROM store_cells GROUP BY tablename, rowkey, family, qualifier
)"""

CELL_LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_CELLS_TO_ROW = """rows_pivot AS (
  SELECT rowkey,
    arg_max(value, (family, version)) FILTER (WHERE qualifier = 'Uid') AS "Uid",
    arg_max(value, (family, version)) FILTER (WHERE qualifier = 'Aid') AS "Aid",
    arg_max(value, (family, version)) FILTER (WHERE qualifier = 'behavior') AS behavior,
    arg_max(value, (family, version)) FILTER (WHERE qualifier = 'Time') AS "Time"
  FROM store_cells WHERE tablename = 'user_behavior' GROUP BY rowkey
)"""

CELLS_TO_ROW_SQL = f"WITH {_CELLS_TO_ROW} SELECT * FROM rows_pivot"

_STORED_RATINGS = _CELLS_TO_ROW + f""", stored_ratings AS (
  SELECT * FROM (
    SELECT rowkey, {_decode('"Uid"', 'U')} AS "user", {_decode('"Aid"', 'D')} AS item,
           {_whole('behavior')} AS rating
    FROM rows_pivot WHERE "Uid" IS NOT NULL AND "Aid" IS NOT NULL AND behavior IS NOT NULL)
  WHERE "user" IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL
), activity AS (
  SELECT "user", count(*) AS events FROM stored_ratings GROUP BY "user"
), top_users AS (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, "user") AS INTEGER) AS rank, "user", events
  FROM activity ORDER BY events DESC, "user" LIMIT 1000
)"""

RATINGS_EXTRACT_SQL = f"WITH {_STORED_RATINGS} SELECT * FROM stored_ratings"
USER_ACTIVITY_SQL = f"WITH {_STORED_RATINGS} SELECT * FROM activity"
TOP_USERS_SQL = f"WITH {_STORED_RATINGS} SELECT * FROM top_users"
ACTIVE_USER_RATINGS_SQL = f"""WITH {_STORED_RATINGS}
SELECT * FROM stored_ratings WHERE "user" IN (SELECT "user" FROM top_users)"""

ID_ENCODE_SQL = f"""WITH {_STORED_RATINGS}
SELECT 'user' AS kind, "user" AS id, printf('U%07d', "user") AS text
FROM (SELECT DISTINCT "user" FROM stored_ratings)
UNION ALL
SELECT 'item' AS kind, item AS id, printf('D%07d', item) AS text
FROM (SELECT DISTINCT item FROM stored_ratings)"""

ID_DECODE_SQL = f"""
SELECT qualifier, raw,
       CASE WHEN qualifier = 'Uid' THEN {_decode('raw', 'U')} ELSE {_decode('raw', 'D')} END AS id
FROM (SELECT DISTINCT qualifier, value AS raw FROM store_cells
      WHERE tablename = 'user_behavior' AND qualifier IN ('Uid', 'Aid'))"""

OVERWRITTEN_ROWS_SQL = """
SELECT rowkey, count(*) FILTER (WHERE nvalues > 1) AS changed_cells,
       min(first_version) AS first_version, max(last_version) AS last_version
FROM (SELECT rowkey, family, qualifier, count(DISTINCT value) AS nvalues,
             min(version) AS first_version, max(version) AS last_version
      FROM store_cells WHERE tablename = 'user_behavior'
      GROUP BY rowkey, family, qualifier)
GROUP BY rowkey HAVING count(*) FILTER (WHERE nvalues > 1) > 0"""

STORE_TABLE_SIZES_SQL = """
SELECT tablename, count(DISTINCT rowkey) AS rowkeys,
       count(DISTINCT (rowkey, family, qualifier)) AS cells,
       count(*) AS versions, max(version) AS newest
FROM store_cells GROUP BY tablename"""

ROWKEY_TIME_SQL = """
SELECT rowkey, reading_time,
       CASE WHEN reading_time IS NOT NULL THEN substr(rowkey, 1, 2) = strftime(reading_time, '%S') END
         AS salt_ok
FROM (SELECT rowkey,
        CASE WHEN regexp_full_match(substr(rowkey, 3), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(substr(rowkey, 3), '%Y-%m-%d %H:%M:%S') END AS reading_time
      FROM (SELECT DISTINCT rowkey FROM store_cells WHERE starts_with(tablename, 'vib:')))"""

_BULK_PARSED = """bulk_text AS (
  SELECT source, line_no,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS txt
  FROM bulk_cell_lines
), bulk_parsed AS (
  SELECT source, line_no, parts,
    CASE WHEN len(parts) <> 4 THEN 'field_count'
         WHEN parts[1] = '' OR parts[2] = '' THEN 'empty_key' END AS reject_reason
  FROM (SELECT source, line_no, string_split(txt, ',') AS parts FROM bulk_text)
), bulk_fields AS (
  SELECT source, line_no,
    CASE WHEN reject_reason IS NULL THEN parts[1] END AS rowkey,
    CASE WHEN reject_reason IS NULL THEN parts[2] END AS family,
    CASE WHEN reject_reason IS NULL THEN parts[3] END AS qualifier,
    CASE WHEN reject_reason IS NULL THEN parts[4] END AS value,
    reject_reason
  FROM bulk_parsed
)"""

BULK_PARSE_SQL = f"WITH {_BULK_PARSED} SELECT * FROM bulk_fields"

BULK_REJECT_COUNTS_SQL = f"""WITH {_BULK_PARSED}
SELECT source, reject_reason, count(*) AS lines FROM bulk_fields
WHERE reject_reason IS NOT NULL GROUP BY source, reject_reason"""

BULK_LOAD_SQL = f"""WITH {_BULK_PARSED}
SELECT rowkey, family, qualifier, arg_max(value, (source, line_no)) AS value,
       arg_max(source, (source, line_no)) AS source, arg_max(line_no, (source, line_no)) AS line_no
FROM bulk_fields WHERE reject_reason IS NULL GROUP BY rowkey, family, qualifier"""


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {name[:-4].lower(): text.strip() for name, text in globals().items()
            if name.endswith("_SQL") and isinstance(text, str)}
