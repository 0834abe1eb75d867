"""DuckDB reference SQL for the queries over stored readings."""

from ticketgrid.queries.shared_sql import (
    AIR_HOURS,
    ALL_LOG_ROWS,
    PARSED_AIR,
    PARSED_RAIN,
    RAIN_ENTRIES,
    RAIN_ROWS,
    READING_KEY,
    parse_compact_date,
    decimal_mean,
    parse_iso_date,
    latest_readings,
    rounded,
)

FEED_FAILURE_REPORT = f"""
    SELECT 'rain' AS feed, response_id, lat, lon, reason FROM {PARSED_RAIN} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'pm25', response_id, lat, lon, reason FROM {PARSED_AIR} WHERE reason IS NOT NULL"""

REBUILD_RAIN_SERIES = f"""
    SELECT rounded_lat, rounded_lon, date, arg_max(value, response_id) AS precipitation_mm,
        max(response_id) AS response_id
    FROM {RAIN_ENTRIES} GROUP BY rounded_lat, rounded_lon, date"""

HOURLY_AIR_READINGS = f"""
    SELECT response_id, position, rounded_lat, rounded_lon, local_time, value AS pm2_5
    FROM {AIR_HOURS}"""

REBUILD_DAILY_AIR = f"""
    SELECT rounded_lat, rounded_lon, local_time::DATE AS date, {decimal_mean("value")} AS pm2_5,
        count(value)::INT AS n_hours
    FROM (
        FROM {AIR_HOURS} QUALIFY row_number() OVER (
            PARTITION BY rounded_lat, rounded_lon, local_time
            ORDER BY value IS NULL, response_id DESC, position DESC
        ) = 1
    )
    GROUP BY ALL"""

REPAIR_RAIN_AXES = f"""
    SELECT append_seq, date, l.long AS lat, l.lat AS long, y AS rounded_lat, x AS rounded_lon,
        precipitation_mm, y <> l.rounded_lat OR x <> l.rounded_lon AS cell_changed
    FROM (SELECT *, {rounded("long")} AS y, {rounded("lat")} AS x FROM rain_log) l"""

COMPACT_READING_LOGS = f"""
    SELECT metric, rounded_lat, rounded_lon, date, last(value ORDER BY append_seq) AS value,
        count(*) AS n_writes, count(DISTINCT value) AS n_values
    FROM {ALL_LOG_ROWS} GROUP BY metric, rounded_lat, rounded_lon, date"""

MISSING_READING_RANGES = f"""
    WITH wanted AS (
        SELECT *, unnest(
            generate_series(DATE '2022-09-02', DATE '2025-01-16', INTERVAL 1 DAY)
        )::DATE AS date
        FROM (SELECT DISTINCT metric, rounded_lat, rounded_lon FROM {ALL_LOG_ROWS})
    ), missing AS (
        SELECT *, date - (row_number()
            OVER (PARTITION BY metric, rounded_lat, rounded_lon ORDER BY date))::INT AS run
        FROM wanted ANTI JOIN (FROM {ALL_LOG_ROWS} WHERE value IS NOT NULL)
            USING (metric, rounded_lat, rounded_lon, date)
    )
    SELECT metric AS feed, rounded_lat, rounded_lon, min(date) AS first_date,
        max(date) AS last_date, count(*)::INT AS n_days
    FROM missing GROUP BY metric, rounded_lat, rounded_lon, run"""

APPEND_NEW_RAIN_READINGS = f"""
    SELECT rounded_lat, rounded_lon, date, precipitation_mm,
        CASE WHEN append_seq IS NULL THEN 'new' ELSE 'revised' END AS reason
    FROM ({REBUILD_RAIN_SERIES})
    LEFT JOIN {latest_readings(RAIN_ROWS)} USING (rounded_lat, rounded_lon, date)
    WHERE value IS DISTINCT FROM precipitation_mm"""

UPSERT_READING_CACHE = f"""
    SELECT coalesce(w.key, c.key) AS key, if(w.key IS NULL, c.value, w.value) AS value,
        CASE WHEN w.key IS NULL THEN 'untouched'
             WHEN c.key IS NULL THEN 'inserted'
             WHEN w.value IS NOT DISTINCT FROM c.value THEN 'unchanged'
             ELSE 'updated'
        END AS change
    FROM reading_cache c
    FULL JOIN (SELECT {READING_KEY} AS key, value FROM ({COMPACT_READING_LOGS})) w
        ON w.key = c.key"""

LIST_CACHE_KEYS = rf"""
    WITH recognised AS (
        SELECT key, p[1] AS metric, try_cast(p[2] AS DOUBLE) AS rounded_lat,
            try_cast(p[3] AS DOUBLE) AS rounded_lon,
            CASE p[1] WHEN 'rain' THEN {parse_compact_date("p[4]")}
                      WHEN 'pm25' THEN {parse_iso_date("p[4]")}
            END AS date
        FROM (SELECT key, string_split(key, ':') AS p FROM reading_cache)
        WHERE len(p) = 4 AND date IS NOT NULL
            AND regexp_full_match(p[2], '-?\d+\.\d+') AND regexp_full_match(p[3], '-?\d+\.\d+')
    )
    SELECT key, metric, rounded_lat, rounded_lon, date, value
    FROM reading_cache LEFT JOIN recognised USING (key)"""
