"""DuckDB reference SQL for the final output of the streaming queries."""

from ticketgrid.queries.collection_sql import PUBLISH_CELLS
from ticketgrid.queries.enrichment_sql import ENRICH_TICKETS
from ticketgrid.queries.shared_sql import (
    AIR_ROWS,
    LOCATED_TICKETS,
    CLEAN_TICKET_COLUMNS,
    RAIN_ROWS,
    READING_KEY,
    validate_tickets,
    decimal_mean,
    latest_readings,
    tags_as_text,
    week_sunday,
)

STREAM_CLEAN_TICKETS = tags_as_text(
    f"SELECT ticket_id, {CLEAN_TICKET_COLUMNS} FROM ({validate_tickets('tickets')}) WHERE failed_rule IS NULL"
)

STREAM_NEW_CELLS = PUBLISH_CELLS

STREAM_ENRICH_TICKETS = ENRICH_TICKETS

STREAM_WEEKLY_TAG_COUNTS = f"""
    SELECT district, {week_sunday("date")} + 1 AS week_start, tag, count(*) AS n_tickets
    FROM (SELECT *, unnest(list_distinct(type_array)) AS tag FROM staged_tickets) GROUP BY ALL"""

STREAM_LATEST_AIR_READINGS = f"""
    SELECT {READING_KEY} AS key, value, append_seq
    FROM (SELECT 'pm25' AS metric, * FROM {latest_readings(AIR_ROWS)})"""

STREAM_TRAILING_RAIN = f"""
    SELECT rounded_lat, rounded_lon, r.date + ahead::INT AS date,
        {decimal_mean("value")} AS avg_precipitation_7days, count(*) AS n_readings
    FROM (SELECT *, unnest(range(8)) AS ahead FROM {RAIN_ROWS} WHERE value IS NOT NULL) r
    GROUP BY ALL"""

STREAM_MATCH_AIR_READINGS = f"""
    SELECT {CLEAN_TICKET_COLUMNS}, append_seq, value AS pm2_5
    FROM {LOCATED_TICKETS} JOIN {AIR_ROWS} USING (rounded_lat, rounded_lon, date)"""
