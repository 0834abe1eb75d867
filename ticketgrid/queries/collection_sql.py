"""DuckDB reference SQL for the collection queries."""

from ticketgrid.queries.shared_sql import (
    FETCHED_READINGS,
    FETCHED_AIR,
    FETCHED_RAIN,
    ALL_LOG_ROWS,
    CLEAN_ROWS,
    READING_KEY,
    TICKET_CELLS,
    TICKET_DAYS,
    decimal_mean,
    features,
    rounded,
    tags_as_text,
    with_change_type,
)

_RESPONSES = """(
    SELECT * RENAME (lat AS rounded_lat, lon AS rounded_lon)
    FROM (SELECT 'rain' AS feed, * FROM rain_responses
        UNION ALL SELECT 'pm25', * FROM air_responses)
)"""
_LOOKUPS = f"(SELECT unnest(['rain', 'pm25']) AS feed, * FROM {TICKET_CELLS})"


def _json_number(field: str) -> str:
    is_number = f"json_type(doc, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN try_cast(doc ->> '$.{field}' AS DOUBLE) END"


PUBLISH_CELLS = f"""
    SELECT rounded_lat AS lat, rounded_lon AS lon,
        json_object('lat', rounded_lat, 'lon', rounded_lon)::VARCHAR AS value
    FROM {TICKET_CELLS}"""

UNFETCHED_CELLS = f"""
    SELECT rounded_lat, rounded_lon, count(*) FILTER (metric = 'rain') = 0 AS needs_rain,
        count(*) FILTER (metric = 'pm25') = 0 AS needs_air, n_tickets
    FROM {TICKET_CELLS} LEFT JOIN {ALL_LOG_ROWS} USING (rounded_lat, rounded_lon)
    GROUP BY rounded_lat, rounded_lon, n_tickets HAVING needs_rain OR needs_air"""

DECODE_CELL_MESSAGES = f"""
    WITH sent AS (
        SELECT message_id, {_json_number("lat")} AS y, {_json_number("lon")} AS x
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM cell_messages)
    ), checked AS (
        SELECT message_id, coalesce(isfinite(y) AND isfinite(x), false) AS ok,
            CASE WHEN ok THEN y END AS lat, CASE WHEN ok THEN x END AS lon
        FROM sent
    )
    SELECT *, {rounded("lat")} AS rounded_lat, {rounded("lon")} AS rounded_lon FROM checked"""

RAINFALL_CONSUMER = f"""
    SELECT message_id, date, m.lon AS lat, m.lat AS long, rounded_lat, rounded_lon,
        value AS precipitation_mm
    FROM ({DECODE_CELL_MESSAGES}) m JOIN {FETCHED_RAIN} USING (rounded_lat, rounded_lon)"""

AIR_QUALITY_CONSUMER = f"""
    SELECT message_id, date, value AS pm2_5, rounded_lat, rounded_lon
    FROM ({DECODE_CELL_MESSAGES}) JOIN {FETCHED_AIR} USING (rounded_lat, rounded_lon)"""

STREAM_FAN_OUT = f"""
    SELECT metric AS consumer, message_id,
        CASE WHEN NOT ok THEN 'bad_message' WHEN count(date) = 0 THEN 'no_data' ELSE 'stored' END
            AS outcome,
        count(date) AS n_rows
    FROM (SELECT unnest(['rain', 'pm25']) AS metric, * FROM ({DECODE_CELL_MESSAGES}))
    LEFT JOIN {FETCHED_READINGS} USING (metric, rounded_lat, rounded_lon)
    GROUP BY metric, message_id, ok"""

COLLECT_CONTEXT = f"""
    SELECT {READING_KEY} AS key, value
    FROM {FETCHED_READINGS} JOIN {TICKET_CELLS} USING (rounded_lat, rounded_lon)"""

REFRESH_FEATURES_FROM_FEEDS = tags_as_text(
    features(
        CLEAN_ROWS, FETCHED_RAIN, f"(SELECT *, 0 AS append_seq FROM {FETCHED_AIR})"
    )
)

FETCH_REQUEST_PLAN = f"""
    SELECT feed, rounded_lat, rounded_lon,
        CASE feed
            WHEN 'rain' THEN concat('parameters=PRECTOTCORR&community=RE&longitude=', rounded_lon,
                '&latitude=', rounded_lat, '&start=20220902&end=20250116&format=JSON')
            ELSE concat('latitude=', rounded_lat, '&longitude=', rounded_lon,
                '&hourly=pm2_5&start_date=2022-09-02&end_date=2025-01-16')
        END AS request,
        n_tickets
    FROM {_LOOKUPS}"""

FETCH_CELL_RESPONSES = f"""
    SELECT feed, rounded_lat, rounded_lon, status, length(body)::INT AS body_chars,
        CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'ok' ELSE 'bad_status' END
            AS outcome
    FROM {_LOOKUPS} LEFT JOIN {_RESPONSES} USING (feed, rounded_lat, rounded_lon)
    QUALIFY row_number()
        OVER (PARTITION BY feed, rounded_lat, rounded_lon ORDER BY response_id DESC) = 1"""

FETCH_WITH_RETRIES = f"""
    WITH successes AS (
        SELECT *, row_number()
            OVER (PARTITION BY feed, rounded_lat, rounded_lon ORDER BY response_id) AS attempt
        FROM {_RESPONSES} QUALIFY attempt <= 3 AND status = 200
    )
    SELECT feed, rounded_lat, rounded_lon, coalesce(min(attempt), 3)::INT AS attempts,
        count(attempt) > 0 AS succeeded, min(response_id) AS response_id
    FROM {_LOOKUPS} LEFT JOIN successes USING (feed, rounded_lat, rounded_lon)
    GROUP BY feed, rounded_lat, rounded_lon"""

AIR_QUALITY_BACKFILL = f"""
    SELECT date, value AS pm2_5, rounded_lat, rounded_lon
    FROM {FETCHED_AIR} JOIN {TICKET_CELLS} USING (rounded_lat, rounded_lon)"""

MISSING_CALENDAR_PAGES = """
    SELECT place, year, page_id, status,
        CASE WHEN page_id IS NULL THEN 'never_fetched'
             WHEN status IS NULL THEN 'no_answer'
             WHEN status <> 200 THEN 'bad_status'
             WHEN body IS NULL OR body NOT ILIKE '%<table%' THEN 'no_table'
        END AS problem
    FROM (SELECT DISTINCT place, unnest(range(2021, 2026))::INT AS year FROM holiday_pages)
    LEFT JOIN (FROM holiday_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY place, year))
        USING (place, year)
    WHERE problem IS NOT NULL"""

# Decodes only the five common HTML entities; the tests check the others against Python's parser.
HTML_TABLE_ROWS = r"""
    WITH pages AS (
        SELECT page_id, regexp_extract_all(
            regexp_extract(body, '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>'
        ) AS markup
        FROM holiday_pages
    )
    SELECT page_id, row_no::INT AS row_no, list_transform(
        regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1),
        lambda td: array_to_string(list_transform(
            regexp_split_to_array(td, '<[^>]*>'),
            lambda piece: piece.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                .replace('&#39;', chr(39)).replace('&amp;', '&')
                .regexp_replace('^\s+|\s+$', '', 'g')
        ), '')
    ) AS cells
    FROM (SELECT page_id, unnest(range(len(markup))) AS row_no, unnest(markup) AS tr FROM pages)"""

SCRAPE_HOLIDAY_CALENDAR = rf"""
    WITH newest AS (
        FROM holiday_pages WHERE year BETWEEN 2021 AND 2025
        QUALIFY page_id = max(page_id) OVER (PARTITION BY place, year)
    )
    SELECT place, year,
        CASE WHEN length(words[1]) = 3 AND regexp_full_match(words[2], '\d\d?')
            THEN try_strptime(concat_ws(' ', year, words[1], words[2]), '%Y %b %d')::DATE
        END AS holiday_date,
        cells[3] AS holiday_name
    FROM newest
    JOIN (SELECT *, string_split(cells[2], ' ') AS words FROM ({HTML_TABLE_ROWS})) USING (page_id)
    WHERE status = 200 AND row_no > 0 AND len(cells) >= 4"""

FETCH_CALENDAR_PAGES = """
    SELECT place, year, status, length(body)::INT AS body_chars,
        CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'ok' ELSE 'bad_status' END
            AS outcome
    FROM (SELECT DISTINCT place, unnest(range(2021, 2026))::INT AS year FROM holiday_pages)
    LEFT JOIN (FROM holiday_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY place, year))
        USING (place, year)"""

ENRICH_FROM_SCRAPED_CALENDAR = tags_as_text(f"""
    WITH chosen AS (
        FROM ({SCRAPE_HOLIDAY_CALENDAR}) WHERE holiday_date IS NOT NULL
        QUALIFY place = min(place) OVER ()
    )
    SELECT *, (SELECT min(place) FROM chosen) AS calendar_place
    FROM ({features(calendar="chosen")})""")

STREAM_CONTEXT_FROM_CSV_LOGS = f"""
    WITH rain AS (
        SELECT rounded_lat, rounded_lon, r.date + ahead::INT AS date, count(*) AS n,
            {decimal_mean("precipitation_mm")} AS avg_precipitation_7days
        FROM (SELECT *, unnest(range(8)) AS ahead FROM ({RAINFALL_CONSUMER})) r GROUP BY ALL
    ), air AS (
        SELECT DISTINCT * EXCLUDE (message_id), true AS logged FROM ({AIR_QUALITY_CONSUMER})
    )
    SELECT rounded_lat, rounded_lon, date, coalesce(n, 0) AS n_rain_readings,
        avg_precipitation_7days, logged IS NOT NULL AS has_air, pm2_5
    FROM rain FULL JOIN air USING (rounded_lat, rounded_lon, date)"""

_BACKFILLED_FEATURES = features(
    rain="(FROM extended WHERE metric = 'rain')",
    air="(FROM extended WHERE metric = 'pm25')",
)
TOP_UP_FEATURES = tags_as_text(f"""
    WITH valued AS (
        FROM {ALL_LOG_ROWS} WHERE value IS NOT NULL
    ), needed AS (
        SELECT 'pm25' AS metric, * FROM {TICKET_DAYS}
        UNION SELECT 'rain', * REPLACE (date - unnest(range(8))::INT AS date) FROM {TICKET_DAYS}
    ), asked AS (
        FROM needed ANTI JOIN valued USING (metric, rounded_lat, rounded_lon, date)
        WHERE date BETWEEN '2022-09-02' AND '2025-01-16'
    ), extended AS (
        FROM {ALL_LOG_ROWS} UNION ALL BY NAME
        SELECT *, 1::BIGINT << 62 AS append_seq FROM {FETCHED_READINGS}
        SEMI JOIN asked USING (metric, rounded_lat, rounded_lon)
        ANTI JOIN valued USING (metric, rounded_lat, rounded_lon, date)
        WHERE value IS NOT NULL
    )
    {with_change_type(_BACKFILLED_FEATURES, features())}""")
