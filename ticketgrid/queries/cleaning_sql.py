"""DuckDB reference SQL for the cleaning queries."""

from ticketgrid.queries.shared_sql import (
    CLEAN_ROWS,
    COORDINATES,
    CLEAN_TICKET_COLUMNS,
    validate_tickets,
    tags_as_text,
)
from ticketgrid.schemas import EXPORT_FIELDS

_VALIDATED_TICKETS = f"({validate_tickets('tickets')})"

CLEAN_TICKETS = tags_as_text(CLEAN_ROWS)

CLEAN_TICKETS_WIDE = tags_as_text(f"""
    SELECT ticket_id, regexp_replace(type, '[{{}}]', '', 'g') AS type, remark, coords, subdistrict,
        district, province, timestamp, received_at, date, year, week, type_array, lat, long
    FROM {_VALIDATED_TICKETS} WHERE failed_rule IS NULL""")

CLEANING_FUNNEL = f"""
    WITH stages(step, stage) AS (
        VALUES (0, 'raw'), (1, 'enough_values'), (2, 'has_type'), (3, 'after_cutoff'),
            (4, 'has_place'), (5, 'no_link'), (6, 'known_tags')
    ), failed AS (
        SELECT step AS failed_at FROM {_VALIDATED_TICKETS} LEFT JOIN stages ON stage = failed_rule
    )
    SELECT *, (SELECT count(*) FROM failed WHERE failed_at IS NULL OR failed_at > step) AS n_rows
    FROM stages"""

REJECTED_TICKETS = f"""
    SELECT ticket_id, type, coords, subdistrict, district, province, timestamp, failed_rule
    FROM {_VALIDATED_TICKETS} WHERE failed_rule IS NOT NULL"""

UNKNOWN_TAG_REPORT = f"""
    WITH marked AS (
        SELECT failed_rule,
            list_distinct(list_filter(type_array, lambda t: NOT list_contains(known, t))) AS strange
        FROM (SELECT *, (SELECT list(tag) FROM allowed_tags) AS known FROM {_VALIDATED_TICKETS})
        WHERE type <> '{{}}'
    )
    SELECT tag, count(*) AS n_rows,
        count(*) FILTER (failed_rule = 'known_tags' AND len(strange) = 1) AS n_recoverable
    FROM (SELECT *, unnest(strange) AS tag FROM marked) GROUP BY tag"""

COORDINATE_AUDIT = f"""
    SELECT province,
        CASE WHEN coords IS NULL THEN 'missing'
             WHEN lat IS NULL OR long IS NULL THEN 'unreadable'
             WHEN lat = 0 AND long = 0 THEN 'zero'
             WHEN lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 THEN 'ok'
             WHEN long BETWEEN -90 AND 90 AND lat BETWEEN -180 AND 180 THEN 'swapped'
             ELSE 'out_of_range'
        END AS verdict,
        count(*) AS n_rows
    FROM (SELECT *, {COORDINATES} FROM tickets) GROUP BY ALL"""

_CURRENT_VERSIONS = """(
    FROM tickets QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY received_at DESC, type DESC NULLS LAST, coords DESC NULLS LAST,
            subdistrict DESC NULLS LAST, district DESC NULLS LAST, province DESC NULLS LAST,
            timestamp DESC NULLS LAST
    ) = 1)"""

MERGE_RESENT_TICKETS = tags_as_text(f"""
    SELECT ticket_id, received_at, {CLEAN_TICKET_COLUMNS}
    FROM ({validate_tickets(_CURRENT_VERSIONS)}) WHERE failed_rule IS NULL""")

_TEXT_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}"
    for i, name in enumerate(EXPORT_FIELDS, 1)
    if i > 1
)

INGEST_TICKET_EXPORTS = rf"""
    WITH files AS (
        SELECT file_name, ltrim(arg_max(csv_text, export_id), chr(65279)) AS content
        FROM ticket_exports GROUP BY file_name
    ), records AS (
        SELECT file_name, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
        FROM files
    ), split AS (
        SELECT file_name, list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
        FROM records
    )
    SELECT file_name, try_cast(fields[1] AS BIGINT) AS ticket_id, {_TEXT_FIELDS}
    FROM split
    WHERE len(fields) = 10 AND regexp_full_match(fields[1], '[+-]?\d+') AND ticket_id IS NOT NULL"""

CLEAN_EXPORT_FILES = tags_as_text(f"""
    SELECT {CLEAN_TICKET_COLUMNS} FROM ({validate_tickets(f"({INGEST_TICKET_EXPORTS})", "ticket_id, remark")})
    WHERE failed_rule IS NULL""")

STAGED_CSV_ROUND_TRIP = "SELECT * FROM staged_tickets"
