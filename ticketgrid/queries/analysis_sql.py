"""DuckDB reference SQL for the analysis queries that have exact results."""

from ticketgrid.queries.shared_sql import (
    AIR_ROWS,
    LOCATED_TICKETS,
    RAIN_ROWS,
    TICKET_CELLS,
    decimal_mean,
    features,
    in_holiday_week,
    latest_readings,
    rounded,
    week_sunday,
)

LATEST_TICKETS = """
    SELECT (row_number() OVER (
        ORDER BY date DESC, year, week, lat NULLS FIRST, long NULLS FIRST, subdistrict, district,
            province, type_array
    ))::INT AS position, *
    FROM staged_tickets QUALIFY position <= 20"""

_TAG_OCCURRENCES = """(
    FROM (
        SELECT ticket, unnest(type_array) AS tag
        FROM (SELECT row_number() OVER () AS ticket, * FROM staged_tickets)
    ) WHERE tag IS NOT NULL)"""

LEARN_TAG_VOCABULARY = f"""
    SELECT tag, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::INT AS tag_index,
        count(*) AS n_occurrences, count(DISTINCT ticket) AS n_tickets
    FROM {_TAG_OCCURRENCES} GROUP BY tag"""

MULTI_HOT_TAGS = f"""
    SELECT * EXCLUDE (vocabulary),
        list_transform(vocabulary, lambda tag: list_contains(type_array, tag)::INT) AS type_vector
    FROM (
        SELECT *, (SELECT list(tag ORDER BY tag_index) FROM ({LEARN_TAG_VOCABULARY})) AS vocabulary
        FROM staged_tickets
    )"""

TAG_COOCCURRENCE = f"""
    WITH held AS MATERIALIZED (SELECT DISTINCT * FROM {_TAG_OCCURRENCES})
    SELECT *, n_both / n_either AS overlap
    FROM (
        SELECT *, (SELECT count(DISTINCT ticket) FROM held WHERE tag IN (tag_a, tag_b)) AS n_either
        FROM (
            SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
            FROM held a JOIN held b ON a.ticket = b.ticket AND a.tag < b.tag GROUP BY ALL
        )
    )"""

DISTRICT_WEEK_FEATURES = f"""
    SELECT district, {week_sunday("date")} + 1 AS week_start, tag, count(*) AS n_tickets,
        holiday_this_week, {decimal_mean("avg_precipitation_7days")} AS mean_precipitation,
        {decimal_mean("pm2_5")} AS mean_pm2_5
    FROM (SELECT *, unnest(list_distinct(type_array)) AS tag FROM ({features()})) GROUP BY ALL"""

TAG_SHARE_BY_WEATHER = f"""
    WITH banded AS (
        SELECT type_array, unnest(['rain', 'pm25']) AS measure,
            unnest([floor(avg_precipitation_7days / 5) * 5, floor(pm2_5 / 10) * 10])::INT
                AS band_start
        FROM ({features()})
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY measure, band_start) AS n_band FROM banded
    )
    SELECT measure, band_start, tag, count(*) AS n_tickets, n_band, count(*) / n_band AS share
    FROM (SELECT *, unnest(list_distinct(type_array)) AS tag FROM sized)
    GROUP BY measure, band_start, tag, n_band"""

HOLIDAY_WEEK_EFFECT = f"""
    WITH days AS (
        SELECT date, {in_holiday_week("date")} AS holiday
        FROM (
            SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM staged_tickets
        )
    ), counts AS (
        SELECT tag, count(*) FILTER (holiday) AS n_holiday, count(*) FILTER (NOT holiday) AS n_other
        FROM (SELECT date, unnest(list_distinct(type_array)) AS tag FROM staged_tickets)
        JOIN days USING (date) GROUP BY tag
    ), rates AS (
        SELECT *, n_holiday / nullif((SELECT count(*) FROM days WHERE holiday), 0) AS holiday_rate,
            n_other / nullif((SELECT count(*) FROM days WHERE NOT holiday), 0) AS other_rate
        FROM counts
    )
    SELECT *, holiday_rate / nullif(other_rate, 0) AS lift FROM rates"""

COARSE_GRID_CONTEXT = f"""
    SELECT {rounded("rounded_lat", 1)} AS coarse_lat, {rounded("rounded_lon", 1)} AS coarse_lon,
        date, count(district) AS n_tickets, {decimal_mean("rain")} AS precipitation_mm,
        avg(air) AS pm2_5
    FROM (
        FROM {LOCATED_TICKETS}
        UNION ALL BY NAME SELECT *, value AS rain FROM {latest_readings(RAIN_ROWS)}
        UNION ALL BY NAME SELECT *, value AS air FROM {latest_readings(AIR_ROWS)}
    )
    GROUP BY ALL"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE busy AS (
        SELECT *, row_number() OVER (ORDER BY rounded_lat, rounded_lon) AS id
        FROM {TICKET_CELLS} WHERE n_tickets >= 30
    ), touches AS (
        SELECT a.id, b.id AS neighbour FROM busy a JOIN busy b
            ON abs(a.rounded_lat - b.rounded_lat) < 0.015
            AND abs(a.rounded_lon - b.rounded_lon) < 0.015
    ), reaches(origin, id) AS (
        SELECT id, id FROM busy UNION SELECT origin, neighbour FROM reaches JOIN touches USING (id)
    )
    SELECT c.rounded_lat, c.rounded_lon, c.n_tickets, r.rounded_lat AS region_lat,
        r.rounded_lon AS region_lon, count(*) OVER (PARTITION BY region) AS region_cells,
        (sum(c.n_tickets) OVER (PARTITION BY region))::BIGINT AS region_tickets
    FROM busy c JOIN (SELECT id, min(origin) AS region FROM reaches GROUP BY id) USING (id)
    JOIN busy r ON r.id = region"""
