"""Reference SQL (DuckDB dialect) stating what the batch jobs return, for tests.

The SQL restates the decode and cleaning rules with DuckDB's own JSON functions,
so it shares no parsing logic with the Spark jobs. Tables are registered as
views named ``trip_messages``, ``trip_archive`` and ``offset_commits``.
Hexadecimal float durations are not restated here.
"""

from __future__ import annotations

_NUMERIC_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"


def _decoded(source: str, text: str, keep: str) -> str:
    """CTE chain ending in ``decoded``: every row with the six fields, clean columns and reject reason."""
    return f"""
src AS (SELECT {keep}, {text} AS txt FROM {source}),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS js
  FROM src
),
fields AS (
  SELECT *,
    json_type(js, '$.trip_id') AS tid_t, json_extract_string(js, '$.trip_id') AS tid_s,
    json_type(js, '$.start_time') AS st_t, json_extract_string(js, '$.start_time') AS start_time,
    json_type(js, '$.end_time') AS et_t, json_extract_string(js, '$.end_time') AS end_time,
    json_type(js, '$.tripduration') AS td_t, json_extract_string(js, '$.tripduration') AS tripduration,
    json_type(js, '$.from_station_name') AS fs_t, json_extract_string(js, '$.from_station_name') AS from_station_name,
    json_type(js, '$.to_station_name') AS ts_t, json_extract_string(js, '$.to_station_name') AS to_station_name
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN tid_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           OR (tid_t = 'VARCHAR' AND regexp_full_match(tid_s, '{_NUMERIC_TEXT}'))
         THEN try_cast(trunc(try_cast(tid_s AS DECIMAL(38,18))) AS BIGINT) END AS trip_id,
    regexp_replace(replace(tripduration, ',', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS td_trim
  FROM fields
),
decoded AS (
  SELECT *,
    CASE
      WHEN txt IS NULL OR regexp_full_match(txt, '\\s*') THEN 'empty'
      WHEN js IS NULL THEN 'bad_json'
      WHEN coalesce(st_t, '') <> 'VARCHAR' OR length(start_time) < 10 THEN 'bad_start_time'
      WHEN NOT (tid_t IS NULL OR tid_t = 'NULL' OR (tid_t = 'VARCHAR' AND tid_s = '') OR trip_id IS NOT NULL) THEN 'bad_trip_id'
      WHEN coalesce(et_t, '') IN ('OBJECT', 'ARRAY') OR coalesce(td_t, '') IN ('OBJECT', 'ARRAY')
        OR coalesce(fs_t, '') IN ('OBJECT', 'ARRAY') OR coalesce(ts_t, '') IN ('OBJECT', 'ARRAY') THEN 'bad_field'
    END AS reason,
    substr(start_time, 1, 10) AS date,
    CASE
      WHEN regexp_full_match(td_trim, '{_DECIMAL_TEXT}') THEN CAST(regexp_replace(td_trim, '[fFdD]$', '') AS DOUBLE)
      WHEN td_trim = 'NaN' THEN 'NaN'::DOUBLE
      WHEN td_trim IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
      WHEN td_trim = '-Infinity' THEN '-Infinity'::DOUBLE
    END AS duration,
    coalesce(from_station_name, 'null') AS from_station,
    coalesce(to_station_name, 'null') AS to_station
  FROM typed
)"""


MESSAGES_DECODED = _decoded(
    "trip_messages", "decode(\"value\")", "\"partition\", \"offset\", \"timestamp\", \"value\", \"key\", topic"
)

ARCHIVE_DECODED = _decoded(
    "(SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1 FROM trip_archive)",
    "CASE WHEN ends_with(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END",
    "file_name, line_no, line",
)

CLEAN = f"""WITH {MESSAGES_DECODED},
clean AS (SELECT * FROM decoded WHERE reason IS NULL),
endpoints AS (
  SELECT "partition", "offset", "timestamp", 0 AS pos, date, from_station AS station FROM clean
  UNION ALL
  SELECT "partition", "offset", "timestamp", 1 AS pos, date, to_station AS station FROM clean
)"""

DECODE_TRIPS_SQL = CLEAN + """
SELECT "partition", "offset", trip_id, start_time, end_time, tripduration, from_station_name, to_station_name FROM clean"""

CLEAN_TRIPS_SQL = CLEAN + """
SELECT "partition", "offset", date, duration, from_station, to_station FROM clean"""

TRIP_ENDPOINTS_SQL = CLEAN + """
SELECT "partition", "offset", pos, date, station FROM endpoints"""

REJECTED_TRIP_MESSAGES_SQL = f"""WITH {MESSAGES_DECODED}
SELECT "partition", "offset", "value", reason FROM decoded WHERE reason IS NOT NULL"""

DAILY_DURATION_TOTALS_SQL = CLEAN + """
SELECT date, sum(duration) AS totalDuration, count(*) AS count FROM clean WHERE duration IS NOT NULL GROUP BY date"""

DAILY_AVG_DURATION_SQL = CLEAN + """
SELECT date, sum(duration) / count(*) AS averageDuration FROM clean WHERE duration IS NOT NULL GROUP BY date"""

DAILY_TRIP_COUNT_SQL = CLEAN + """
SELECT date, count(*) AS tripsCount FROM clean GROUP BY date"""

STATION_DEPARTURES_SQL = CLEAN + """
SELECT date, from_station AS station, count(*) AS trips FROM clean GROUP BY ALL"""

STATION_ARRIVALS_SQL = CLEAN + """
SELECT date, to_station AS station, count(*) AS trips FROM clean GROUP BY ALL"""

STATION_VISITS_SQL = CLEAN + """
SELECT date, station, count(*) AS visits FROM endpoints GROUP BY ALL"""

STATION_DAY_ACTIVITY_SQL = CLEAN + """
SELECT date, station, count(*) FILTER (WHERE pos = 0) AS departures, count(*) FILTER (WHERE pos = 1) AS arrivals,
       count(*) AS visits
FROM endpoints GROUP BY ALL"""

STATION_TOTALS_SQL = CLEAN + """,
act AS (SELECT date, station, count(*) FILTER (WHERE pos = 0) AS d, count(*) FILTER (WHERE pos = 1) AS a FROM endpoints GROUP BY ALL)
SELECT station, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, count(*) AS active_days,
       min(date COLLATE "C") AS first_date, max(date COLLATE "C") AS last_date
FROM act GROUP BY station"""

STATION_AVG_DURATION_SQL = CLEAN + """
SELECT from_station AS station, count(*) AS trips, sum(duration) / count(*) AS averageDuration
FROM clean WHERE duration IS NOT NULL GROUP BY ALL"""

_DEPARTURES = CLEAN + """,
dep AS (SELECT date, from_station AS station, count(*) AS trips FROM clean GROUP BY ALL),
pop AS (
  SELECT date, station, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY trips DESC, station COLLATE "C") AS rn FROM dep
  ) WHERE rn = 1
)"""

POPULAR_STATION_SQL = _DEPARTURES + """
SELECT date, station, trips FROM pop"""

POPULAR_STATION_DAYS_SQL = _DEPARTURES + """
SELECT station, count(*) AS days_led, max(trips) AS most_trips FROM pop GROUP BY station"""

POPULAR_STATION_ARRIVAL_SQL = CLEAN + """,
ordered AS (
  SELECT date, from_station AS station,
         row_number() OVER (PARTITION BY date, from_station ORDER BY "timestamp", "partition", "offset") AS nth,
         count(*) OVER (PARTITION BY date, from_station) AS trips,
         "timestamp", "partition", "offset"
  FROM clean
),
reached AS (SELECT * FROM ordered WHERE nth = trips)
SELECT date, station, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY trips DESC, "timestamp", "partition", "offset") AS rn FROM reached
) WHERE rn = 1"""

_VISITS_RANKED = CLEAN + """,
visits AS (SELECT date, station, count(*) AS visits FROM endpoints GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY visits DESC, station COLLATE "C") AS rank FROM visits
)"""

TOP_STATIONS_SQL = _VISITS_RANKED + """
SELECT date, list(station ORDER BY rank) AS stations FROM ranked WHERE rank <= 3 GROUP BY date"""

TOP_STATIONS_K_SQL = _VISITS_RANKED + """
SELECT date, rank::INTEGER AS rank, station, visits FROM ranked WHERE rank <= 3"""

TOP_STATIONS_RANKED_SQL = _VISITS_RANKED + """
SELECT date, rank::INTEGER AS rank, station FROM ranked WHERE rank <= 3"""

TOP_STATIONS_ARRIVAL_SQL = CLEAN + """,
visits AS (
  SELECT date, station, count(*) AS visits, min(("timestamp", "partition", "offset", pos)) AS first_seen
  FROM endpoints GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY visits DESC, first_seen) AS rank FROM visits)
SELECT date, list(station ORDER BY rank) AS stations FROM ranked WHERE rank <= 3 GROUP BY date"""

DAILY_SUMMARY_SQL = _VISITS_RANKED + """,
dep AS (SELECT date, from_station AS station, count(*) AS trips FROM clean GROUP BY ALL),
pop AS (
  SELECT date, station, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY trips DESC, station COLLATE "C") AS rn FROM dep
  ) WHERE rn = 1
),
top AS (SELECT date, list(station ORDER BY rank) AS stations FROM ranked WHERE rank <= 3 GROUP BY date),
days AS (
  SELECT date, count(*) AS tripsCount,
         sum(duration) FILTER (WHERE duration IS NOT NULL) / count(duration) AS averageDuration
  FROM clean GROUP BY date
)
SELECT d.date, d.tripsCount, d.averageDuration, p.station AS popularStation, p.trips AS popularTrips,
       t.stations AS topStations
FROM days d LEFT JOIN pop p USING (date) LEFT JOIN top t USING (date)"""

MESSAGE_COUNTS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones, count(*) FILTER (WHERE "key" IS NULL) AS unkeyed,
       max("offset") + 1 - min("offset") - count(*) AS gap
FROM trip_messages GROUP BY ALL"""

DUPLICATE_PAYLOADS_SQL = """
SELECT "value", count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM trip_messages WHERE "value" IS NOT NULL GROUP BY "value" HAVING count(*) >= 2"""

KEY_SKEW_SQL = """
WITH per_key AS (SELECT "partition", "key", count(*) AS n FROM trip_messages WHERE "key" IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, "key") AS rn,
                  sum(n) OVER (PARTITION BY "partition") AS messages FROM per_key)
SELECT "partition", messages::BIGINT AS messages, "key" AS top_key, n AS top_messages, n / messages AS share
FROM ranked WHERE rn = 1"""

DECODE_AUDIT_SQL = f"""WITH {MESSAGES_DECODED}
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS trips,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND duration IS NULL) AS no_duration,
       count(*) FILTER (WHERE reason IS NULL AND from_station_name IS NULL) AS no_start_station,
       count(*) FILTER (WHERE reason IS NULL AND NOT (regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS junk_day
FROM decoded GROUP BY "partition\""""

DURATION_QUALITY_SQL = CLEAN + """
SELECT date, count(*) AS trips, count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       count(*) FILTER (WHERE isnan(duration) OR isinf(duration)) AS non_finite,
       count(*) FILTER (WHERE duration < 0 AND NOT isnan(duration)) AS negative,
       count(*) FILTER (WHERE duration = 0) AS zero,
       count(*) FILTER (WHERE isfinite(duration) AND duration > 86400) AS over_day
FROM clean GROUP BY date"""

_REAL_DAY = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"

JUNK_TRIP_DAYS_SQL = CLEAN + f"""
SELECT date, count(*) AS trips, min(start_time COLLATE "C") AS sample_start_time FROM clean
WHERE NOT {_REAL_DAY} GROUP BY date"""

LATE_ARRIVALS_SQL = CLEAN + f""",
late AS (
  SELECT date, date_diff('day', CAST(strptime(date, '%Y-%m-%d') AS DATE), CAST(timezone('UTC', "timestamp") AS DATE)) AS d
  FROM clean WHERE {_REAL_DAY}
)
SELECT date, count(*) AS trips, count(*) FILTER (WHERE d <= 0) AS same_day, count(*) FILTER (WHERE d = 1) AS one_day,
       count(*) FILTER (WHERE d BETWEEN 2 AND 7) AS up_to_week, count(*) FILTER (WHERE d > 7) AS later,
       max(d)::INTEGER AS max_late_days
FROM late GROUP BY date"""

REPEATED_TRIP_IDS_SQL = CLEAN + """
SELECT trip_id, count(*) AS copies, count(DISTINCT "value") AS distinct_values
FROM clean WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) >= 2"""

COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset, metadata FROM offset_commits),
o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset)
         AS previous_offset
  FROM c
)
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM o WHERE committed_offset < previous_offset"""

_LATEST_COMMITS = """
latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM offset_commits GROUP BY ALL
)"""

CONSUMER_LAG_SQL = f"""WITH {_LATEST_COMMITS},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM trip_messages GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.commit_time, e.end_offset,
       e.end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e USING (topic, "partition")"""

RESUME_FROM_COMMITS_SQL = f"""WITH {_LATEST_COMMITS},
starts AS (SELECT "partition", min("offset") AS first_offset FROM trip_messages WHERE topic = 'bike-trips' GROUP BY ALL),
points AS (
  SELECT s."partition", coalesce(l.committed_offset, s.first_offset) AS resume_from
  FROM starts s LEFT JOIN latest l ON l."partition" = s."partition" AND l.group_id = 'trip-results-v10' AND l.topic = 'bike-trips'
)
SELECT m."partition", m."offset", p.resume_from FROM trip_messages m JOIN points p USING ("partition")
WHERE m.topic = 'bike-trips' AND m."offset" >= p.resume_from"""

_ARCHIVE = f"WITH {ARCHIVE_DECODED}"

BACKFILL_ARCHIVE_TRIPS_SQL = _ARCHIVE + """
SELECT file_name, line_no, date, duration, from_station, to_station FROM decoded WHERE reason IS NULL"""

ARCHIVE_REJECTS_SQL = _ARCHIVE + """
SELECT file_name, line_no, reason FROM decoded WHERE reason IS NOT NULL"""

ARCHIVE_FILE_AUDIT_SQL = _ARCHIVE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE txt = '') AS blank,
       count(*) FILTER (WHERE reason IS NULL) AS trips,
       count(*) - count(*) FILTER (WHERE reason IS NULL) - count(*) FILTER (WHERE txt = '') AS rejected,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
       min(date COLLATE "C") FILTER (WHERE reason IS NULL) AS first_date,
       max(date COLLATE "C") FILTER (WHERE reason IS NULL) AS last_date
FROM decoded GROUP BY file_name"""

ARCHIVE_DUPLICATE_LINES_SQL = _ARCHIVE + """
SELECT txt AS line, count(*) AS copies, count(DISTINCT file_name) AS files,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line
FROM decoded WHERE txt <> '' GROUP BY txt HAVING count(*) >= 2"""

# Queries whose result a reference statement above states, by query name.
REFERENCE_SQL = {
    "decode_trips": DECODE_TRIPS_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "trip_endpoints": TRIP_ENDPOINTS_SQL,
    "rejected_trip_messages": REJECTED_TRIP_MESSAGES_SQL,
    "daily_duration_totals": DAILY_DURATION_TOTALS_SQL,
    "daily_avg_duration": DAILY_AVG_DURATION_SQL,
    "daily_trip_count": DAILY_TRIP_COUNT_SQL,
    "station_departures": STATION_DEPARTURES_SQL,
    "station_arrivals": STATION_ARRIVALS_SQL,
    "station_visits": STATION_VISITS_SQL,
    "station_day_activity": STATION_DAY_ACTIVITY_SQL,
    "station_totals": STATION_TOTALS_SQL,
    "station_avg_duration": STATION_AVG_DURATION_SQL,
    "popular_station": POPULAR_STATION_SQL,
    "popular_station_arrival": POPULAR_STATION_ARRIVAL_SQL,
    "popular_station_days": POPULAR_STATION_DAYS_SQL,
    "top_stations": TOP_STATIONS_SQL,
    "top_stations_arrival": TOP_STATIONS_ARRIVAL_SQL,
    "top_stations_k": TOP_STATIONS_K_SQL,
    "top_stations_ranked": TOP_STATIONS_RANKED_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "message_counts": MESSAGE_COUNTS_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "key_skew": KEY_SKEW_SQL,
    "decode_audit": DECODE_AUDIT_SQL,
    "duration_quality": DURATION_QUALITY_SQL,
    "junk_trip_days": JUNK_TRIP_DAYS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "repeated_trip_ids": REPEATED_TRIP_IDS_SQL,
    "commit_rewinds": COMMIT_REWINDS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "resume_from_commits": RESUME_FROM_COMMITS_SQL,
    "backfill_archive_trips": BACKFILL_ARCHIVE_TRIPS_SQL,
    "archive_rejects": ARCHIVE_REJECTS_SQL,
    "archive_file_audit": ARCHIVE_FILE_AUDIT_SQL,
    "archive_duplicate_lines": ARCHIVE_DUPLICATE_LINES_SQL,
}

LATE_TRIP_REVISIONS_SQL = CLEAN + f""",
arrived AS (
  SELECT strftime(CAST(timezone('UTC', "timestamp") AS DATE), '%Y-%m-%d') AS batch_day, date, count(*) AS added
  FROM clean GROUP BY ALL
)
SELECT batch_day, date, added,
       sum(added) OVER (PARTITION BY date ORDER BY batch_day ROWS UNBOUNDED PRECEDING)::BIGINT AS tripsCount
FROM arrived"""

REFERENCE_SQL["late_trip_revisions"] = LATE_TRIP_REVISIONS_SQL
