"""SQL stating the expected results of the traffic jobs, written for DuckDB over the input tables
registered as views under their own names.

Each statement restates a job's result declaratively, so tests can compare the
Spark plan with an independent engine.
"""

# Split helper, in SQL: keep leading and inner empty fields, drop trailing ones;
# an empty string gives one empty field and a string of separators none.
_SPLIT_TAB = """CASE WHEN {s} = '' THEN ['']
         WHEN rtrim({s}, chr(9)) = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim({s}, chr(9)), chr(9)) END"""

_PADDED = "' *[0-9]{1,18} *'"

VALID_LOG_LINES_CTE = f"""
log_lines AS (
  SELECT DISTINCT path, "offset", line FROM flow_log
),
log_split AS (
  SELECT path, "offset", {_SPLIT_TAB.format(s="ln")} AS f
  FROM (SELECT path, "offset", regexp_replace(line, chr(13) || '$', '') AS ln FROM log_lines)
),
log_valid AS (
  SELECT path, "offset", f[2] AS phone,
         CAST(trim(f[-3]) AS BIGINT) AS up_flow,
         CAST(trim(f[-2]) AS BIGINT) AS down_flow
  FROM log_split
  WHERE len(f) IN (7, 8)
    AND regexp_full_match(f[-3], {_PADDED})
    AND regexp_full_match(f[-2], {_PADDED})
)"""

_ROUTE = """CASE left(phone, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
              WHEN '139' THEN 3 ELSE 4 END"""

PER_PHONE_TOTALS_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT phone,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM log_valid GROUP BY phone
"""

PER_PHONE_TOTALS_WITH_ROUTE_SQL = f"""
SELECT *, {_ROUTE} AS route FROM ({PER_PHONE_TOTALS_SQL})
"""

VALID_LOG_RECORDS_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT path, "offset", phone, up_flow, down_flow, up_flow + down_flow AS total_flow FROM log_valid
"""

PHONE_ROUTES_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT DISTINCT phone, {_ROUTE} AS route FROM log_valid
"""

HOURLY_ROUTE_TOTALS_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT strptime(regexp_extract(path, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/hr=([0-9]{{2}})', 1) || ' ' ||
                regexp_extract(path, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/hr=([0-9]{{2}})', 2), '%Y-%m-%d %H') AS hour,
       {_ROUTE} AS route,
       count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM log_valid GROUP BY 1, 2
"""

ROUTE_TOTALS_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT {_ROUTE} AS route,
       count(DISTINCT phone) AS phones,
       count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM log_valid GROUP BY 1
"""

TOP_PHONES_PER_ROUTE_SQL = f"""
SELECT route, position, phone, up_flow, down_flow, total_flow FROM (
  SELECT *, row_number() OVER (PARTITION BY route ORDER BY total_flow DESC, phone) AS position
  FROM ({PER_PHONE_TOTALS_WITH_ROUTE_SQL})
) WHERE position <= 3
"""

TOP_PHONES_SQL = f"""
SELECT position, phone, up_flow, down_flow, total_flow FROM (
  SELECT *, row_number() OVER (ORDER BY total_flow DESC, phone) AS position
  FROM ({PER_PHONE_TOTALS_SQL})
) WHERE position <= 10
"""

VALID_SUMMARY_LINES_CTE = f"""
sum_split AS (
  SELECT path, "offset", {_SPLIT_TAB.format(s="ln")} AS f
  FROM (SELECT path, "offset", regexp_replace(line, chr(13) || '$', '') AS ln FROM flow_summary)
),
sum_valid AS (
  SELECT path, "offset", f[1] AS phone,
         CAST(trim(f[2]) AS BIGINT) AS up_flow,
         CAST(trim(f[3]) AS BIGINT) AS down_flow,
         CAST(trim(f[2]) AS BIGINT) + CAST(trim(f[3]) AS BIGINT) AS total_flow,
         CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[4], ' '), '[0-9]{{1,18}}')
              THEN CAST(trim(f[4], ' ') AS BIGINT) END AS stored_total
  FROM sum_split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], {_PADDED}) AND regexp_full_match(f[3], {_PADDED})
)"""

VALID_SUMMARY_ROWS_SQL = f"""
WITH {VALID_SUMMARY_LINES_CTE}
SELECT path, "offset", phone, up_flow, down_flow, total_flow FROM sum_valid
"""

SUMMARY_MISMATCHES_SQL = f"""
WITH {VALID_SUMMARY_LINES_CTE}
SELECT path, "offset", phone, up_flow, down_flow, stored_total, total_flow FROM sum_valid
WHERE stored_total IS NULL OR stored_total <> total_flow
"""

SORTED_SUMMARY_SQL = f"""
WITH {VALID_SUMMARY_LINES_CTE}
SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS position,
       phone, up_flow, down_flow, total_flow
FROM sum_valid
"""

SORTED_SUMMARY_PER_ROUTE_SQL = f"""
WITH {VALID_SUMMARY_LINES_CTE}
SELECT {_ROUTE} AS route,
       row_number() OVER (PARTITION BY {_ROUTE} ORDER BY total_flow DESC, phone, up_flow) AS position,
       phone, up_flow, down_flow, total_flow
FROM sum_valid
"""

TOP_SUMMARY_ROWS_SQL = f"""
SELECT * FROM ({SORTED_SUMMARY_SQL}) WHERE position <= 10
"""

SUMMARY_TEXT_LINES_SQL = f"""
WITH {VALID_SUMMARY_LINES_CTE}
SELECT phone || chr(9) || CAST(up_flow AS VARCHAR) || chr(9) || CAST(down_flow AS VARCHAR) || chr(9)
       || CAST(total_flow AS VARCHAR) AS line
FROM sum_valid
"""

STATUS_ROUTE_TOTALS_SQL = f"""
WITH log_lines AS (
  SELECT DISTINCT path, "offset", line FROM flow_log
),
log_split AS (
  SELECT path, "offset", {_SPLIT_TAB.format(s="ln")} AS f
  FROM (SELECT path, "offset", regexp_replace(line, chr(13) || '$', '') AS ln FROM log_lines)
),
log_valid AS (
  SELECT f[2] AS phone, f[-1] AS status,
         CAST(trim(f[-3]) AS BIGINT) AS up_flow, CAST(trim(f[-2]) AS BIGINT) AS down_flow
  FROM log_split
  WHERE len(f) IN (7, 8) AND regexp_full_match(f[-3], {_PADDED}) AND regexp_full_match(f[-2], {_PADDED})
)
SELECT status, {_ROUTE} AS route, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM log_valid GROUP BY 1, 2
"""

LATE_FILES_SQL = """
WITH per_file AS (
  SELECT path, timezone('UTC', min(received_at)) AS received_at, count(DISTINCT "offset") AS lines
  FROM flow_log WHERE received_at IS NOT NULL GROUP BY path
),
timed AS (
  SELECT path, received_at, lines,
         strptime(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{2})', 1) || ' ' ||
                  regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{2})', 2), '%Y-%m-%d %H') AS hour
  FROM per_file
)
SELECT path, hour, received_at,
       CAST(floor(epoch(received_at)) AS BIGINT) - (CAST(epoch(hour) AS BIGINT) + 3600) AS delay_seconds, lines
FROM timed
WHERE CAST(floor(epoch(received_at)) AS BIGINT) - (CAST(epoch(hour) AS BIGINT) + 3600) > 3600
"""

TRAFFIC_RANKED_PER_ROUTE_SQL = f"""
SELECT route, row_number() OVER (PARTITION BY route ORDER BY total_flow DESC, phone) AS position,
       phone, up_flow, down_flow, total_flow
FROM ({PER_PHONE_TOTALS_WITH_ROUTE_SQL})
"""

USAGE_NOW_AND_BEFORE_SQL = f"""
WITH {VALID_LOG_LINES_CTE}, {VALID_SUMMARY_LINES_CTE},
now AS (SELECT phone, sum(up_flow + down_flow)::BIGINT AS current_flow FROM log_valid GROUP BY phone),
past AS (SELECT phone, sum(total_flow)::BIGINT AS earlier_flow FROM sum_valid GROUP BY phone)
SELECT phone, current_flow, earlier_flow, coalesce(current_flow, 0) - coalesce(earlier_flow, 0) AS change
FROM now FULL JOIN past USING (phone)
"""

TRAFFIC_PER_SITE_SQL = f"""
WITH {VALID_LOG_LINES_CTE}
SELECT translate(f[4], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       count(DISTINCT phone) AS phones, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow + down_flow) AS BIGINT) AS total_flow
FROM log_valid JOIN log_split USING (path, "offset") GROUP BY 1
"""

LINES_PER_HOUR_WITHOUT_SECOND_DELIVERIES_SQL = """
WITH landed AS (
  SELECT DISTINCT path, "offset", line,
         strptime(regexp_extract(path, 'dt=([0-9-]+/hr=[0-9]+)', 1), '%Y-%m-%d/hr=%H') AS hour
  FROM flow_log
),
files AS (SELECT hour, path, list(line ORDER BY "offset") AS content FROM landed GROUP BY 1, 2),
kept AS (SELECT min(path) AS path FROM files GROUP BY hour, content)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY path, "offset") AS position, line
FROM landed JOIN kept USING (path)
"""
