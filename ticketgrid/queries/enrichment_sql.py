"""DuckDB reference SQL for the enrichment queries."""

from ticketgrid.queries.shared_sql import (
    AIR_ROWS,
    CLEAN_ROWS,
    LOCATED_TICKETS,
    CLEAN_TICKET_COLUMNS,
    RAIN_ROWS,
    TICKET_DAYS,
    decimal_mean,
    features,
    in_holiday_week,
    latest_readings,
    rounded,
    tags_as_text,
    trailing_mean,
    week_sunday,
    with_cell,
    with_change_type,
)

_CURRENT_AIR = latest_readings(AIR_ROWS)


def _features_before(cutoff_date: str) -> str:
    rain, air = (
        f"(FROM {log} WHERE appended_at < '{cutoff_date}')"
        for log in (RAIN_ROWS, AIR_ROWS)
    )
    return features(rain=rain, air=air)


ENRICH_TICKETS = tags_as_text(features())

BUILD_FEATURES = tags_as_text(features(CLEAN_ROWS))

ENRICH_KEEP_ALL_TICKETS = f"""
    SELECT {CLEAN_TICKET_COLUMNS}, {in_holiday_week("t.date")} AS holiday_this_week,
        {rounded(trailing_mean("t"))} AS avg_precipitation_7days, {rounded("a.value")} AS pm2_5
    FROM {with_cell("staged_tickets")} t
    LEFT JOIN {_CURRENT_AIR} a USING (rounded_lat, rounded_lon, date)"""

COLLAPSE_DUPLICATE_TICKETS = (
    "SELECT *, count(*) AS n_copies FROM staged_tickets GROUP BY ALL"
)

ENRICHMENT_FUNNEL = f"""
    SELECT district, sum(n_copies)::BIGINT AS n_staged, count(*) AS n_distinct,
        count(lat + long) AS n_located, count(append_seq) AS n_features,
        count(append_seq) FILTER (rain IS NULL) AS n_rain_filled,
        count(append_seq) FILTER (value IS NULL) AS n_air_filled
    FROM (
        SELECT *, {trailing_mean("t")} AS rain
        FROM {with_cell(f"({COLLAPSE_DUPLICATE_TICKETS})")} t
        LEFT JOIN {_CURRENT_AIR} a USING (rounded_lat, rounded_lon, date)
    )
    GROUP BY district"""

HOLIDAY_WEEK_FLAG = f"""
    SELECT *, {week_sunday("date")} + 1 AS week_start,
        {in_holiday_week("date")} AS holiday_this_week,
        EXISTS (FROM holidays WHERE yearweek(holiday_date) = yearweek(date)) AS holiday_iso_week
    FROM staged_tickets"""

HOLIDAY_WEEK_TICKETS = f"SELECT * FROM staged_tickets WHERE {in_holiday_week('date')}"

RAIN_LOOKBACK_PAIRS = f"""
    SELECT t.*, r.append_seq, r.date AS rain_date, r.value AS precipitation_mm
    FROM {TICKET_DAYS} t LEFT JOIN {RAIN_ROWS} r
        ON r.rounded_lat = t.rounded_lat AND r.rounded_lon = t.rounded_lon
        AND r.date BETWEEN t.date - 7 AND t.date"""

TRAILING_RAIN_MEANS = f"""
    SELECT t.*, {decimal_mean("r.value")} AS avg_precipitation, count(r.value) AS n_readings
    FROM (SELECT *, unnest([7, 30, 90]) AS lookback_days FROM {TICKET_DAYS}) t
    LEFT JOIN {RAIN_ROWS} r
        ON r.rounded_lat = t.rounded_lat AND r.rounded_lon = t.rounded_lon
        AND r.date BETWEEN t.date - lookback_days AND t.date
    GROUP BY ALL"""

_PROPAGATION_CTES = ", ".join(f"""known{step} AS MATERIALIZED (
        FROM known{step - 1}
        UNION ALL
        SELECT date, y, x, avg(value), {step}
        FROM (
            SELECT date, y + shift // 3 - 1 AS y, x + shift % 3 - 1 AS x, value
            FROM (SELECT *, unnest(range(9)) AS shift FROM known{step - 1})
        ) ANTI JOIN known{step - 1} USING (date, y, x)
        GROUP BY date, y, x)""" for step in range(1, 6))

FILL_AIR_FROM_NEIGHBOURS = f"""
    WITH known0 AS MATERIALIZED (
        SELECT date, (rounded_lat * 100)::BIGINT AS y, (rounded_lon * 100)::BIGINT AS x, value,
            0 AS fill_round
        FROM {_CURRENT_AIR} WHERE value IS NOT NULL
    ), {_PROPAGATION_CTES}
    SELECT t.*, value AS pm2_5, fill_round
    FROM {TICKET_DAYS} t LEFT JOIN known5 k
        ON k.date = t.date AND y = (rounded_lat * 100)::BIGINT AND x = (rounded_lon * 100)::BIGINT
    WHERE fill_round IS DISTINCT FROM 0"""

CELL_DAY_PANEL = f"""
    SELECT rounded_lat, rounded_lon, date, coalesce(n, 0) AS n_tickets,
        {in_holiday_week("a.date")} AS holiday_this_week,
        {trailing_mean("a")} AS avg_precipitation_7days, a.value AS pm2_5
    FROM {_CURRENT_AIR} a
    LEFT JOIN (SELECT rounded_lat, rounded_lon, date, count(*) AS n FROM {LOCATED_TICKETS} GROUP BY ALL)
        USING (rounded_lat, rounded_lon, date)"""

MERGE_LATE_CONTEXT = tags_as_text(
    with_change_type(features(), _features_before("2024-01-01"))
)

REBUILD_FEATURE_MONTH = tags_as_text(f"""
    SELECT *, strftime(date, '%Y-%m') AS month FROM ({features()}) WHERE month = '2024-12'
    UNION ALL
    SELECT *, strftime(date, '%Y-%m') AS month FROM ({_features_before("2025-01-01")})
    WHERE month <> '2024-12'""")
