"""DuckDB SQL fragments shared by the reference queries.

These favour the simplest formulation, using correlated subqueries and range joins where the
Spark plans avoid them, so that a bug in a plan is not repeated here.
"""


def rounded(value: str, digits: int = 2) -> str:
    """Round a double using its decimal representation, with ties rounded away from zero."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), {digits})::VARCHAR::DOUBLE"


def decimal_mean(value: str) -> str:
    """Compute the mean of doubles by summing their decimal representations."""
    scaled_sum = f"sum(({value})::VARCHAR::DECIMAL(30, 18)) * 1000000"
    return f"({scaled_sum})::VARCHAR::DOUBLE / (count({value}) * 1000000)"


def parse_strict_timestamp(text: str, regex: str, fmt: str) -> str:
    """Parse a timestamp with `fmt` if the text fully matches `regex`; otherwise return null."""
    return (
        f"if(regexp_full_match({text}, '{regex}'), try_strptime({text}, '{fmt}'), NULL)"
    )


def parse_iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return (
        "(" + parse_strict_timestamp(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d") + ")::DATE"
    )


def parse_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date, returning null if it is invalid."""
    return "(" + parse_strict_timestamp(text, r"\d{8}", "%Y%m%d") + ")::DATE"


def week_sunday(date_expr: str) -> str:
    """Return the Sunday on or before a date."""
    return f"({date_expr} - dayofweek({date_expr})::INT)"


def in_holiday_week(date_expr: str, calendar: str = "holidays") -> str:
    """Check whether a date's Sunday-to-Saturday week contains a holiday."""
    return f"EXISTS (FROM {calendar} WHERE holiday_date - {week_sunday(date_expr)} BETWEEN 0 AND 6)"


def tags_as_text(query: str) -> str:
    """Format a query's ``type_array`` column as a string such as ``[a, b]``."""
    null_safe_tags = "list_transform(type_array, lambda tag: coalesce(tag, 'null'))"
    text = f"'[' || coalesce(array_to_string({null_safe_tags}, ', '), '') || ']'"
    return f"SELECT * REPLACE ({text} AS type_array) FROM ({query})"


def _parse_coordinate(index: int) -> str:
    text = f"string_split(coords, ',')[{index}]"
    number_regex = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{number_regex}') AND isfinite({value}), {value}, NULL)"


CLEAN_TICKET_COLUMNS = (
    "year, week, date, lat, long, subdistrict, district, province, type_array"
)
COORDINATES = f"{_parse_coordinate(2)} AS lat, {_parse_coordinate(1)} AS long"


def validate_tickets(
    raw_tickets: str, optional_cols: str = "ticket_id, remark, received_at"
) -> str:
    """Add derived columns and the first failed validation rule to each raw ticket."""
    required_cols = [
        "type",
        "coords",
        "subdistrict",
        "district",
        "province",
        "timestamp",
    ]
    non_null_count = " + ".join(
        f"({c} IS NOT NULL)::INT" for c in required_cols + optional_cols.split(", ")
    )
    has_null_or_url = " OR ".join(
        f"{c} IS NULL OR {c} LIKE 'https:%'" for c in required_cols
    )
    return f"""
        SELECT *, year(date)::INT AS year, weekofyear(date)::INT AS week,
            CASE WHEN {non_null_count} < 5 THEN 'enough_values'
                 WHEN type IS NULL OR type = '{{}}' THEN 'has_type'
                 WHEN date IS NULL OR date <= DATE '2022-09-01' THEN 'after_cutoff'
                 WHEN subdistrict IS NULL OR district IS NULL OR province IS NULL THEN 'has_place'
                 WHEN {has_null_or_url} THEN 'no_link'
                 WHEN NOT list_has_all((SELECT list(tag) FROM allowed_tags), type_array)
                     THEN 'known_tags'
            END AS failed_rule
        FROM (
            SELECT *, {parse_iso_date("left(timestamp, 10)")} AS date, {COORDINATES},
                string_split(regexp_replace(type, '[{{}}]', '', 'g'), ',') AS type_array
            FROM {raw_tickets}
        )"""


def with_cell(tickets: str) -> str:
    """Add grid cell coordinates to clean tickets."""
    cell_cols = f"{rounded('lat')} AS rounded_lat, {rounded('long')} AS rounded_lon"
    return f"(SELECT *, {cell_cols} FROM {tickets})"


def count_tickets_by_cell(tickets: str) -> str:
    """Count clean tickets per grid cell."""
    return f"""(
        SELECT rounded_lat, rounded_lon, count(*) AS n_tickets FROM {with_cell(tickets)}
        WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL)"""


def latest_readings(readings: str) -> str:
    """Select the latest reading per cell and date, ordered by ``append_seq``."""
    return f"""(
        FROM {readings} QUALIFY row_number()
            OVER (PARTITION BY rounded_lat, rounded_lon, date ORDER BY append_seq DESC) = 1)"""


CLEAN_ROWS = f"(SELECT {CLEAN_TICKET_COLUMNS} FROM ({validate_tickets('tickets')}) WHERE failed_rule IS NULL)"
LOCATED_TICKETS = (
    f"(FROM {with_cell('staged_tickets')} WHERE lat IS NOT NULL AND long IS NOT NULL)"
)
TICKET_CELLS = count_tickets_by_cell("staged_tickets")
TICKET_DAYS = f"(SELECT DISTINCT rounded_lat, rounded_lon, date FROM {LOCATED_TICKETS})"

RAIN_ROWS = f"""(
    SELECT {rounded("long")} AS rounded_lat, {rounded("lat")} AS rounded_lon, date, append_seq,
        appended_at, precipitation_mm AS value
    FROM rain_log)"""

AIR_ROWS = f"""(
    SELECT {rounded("rounded_lat")} AS rounded_lat, {rounded("rounded_lon")} AS rounded_lon, date,
        append_seq, appended_at, pm2_5 AS value
    FROM air_log)"""

ALL_LOG_ROWS = f"""(
    SELECT 'rain' AS metric, * FROM {RAIN_ROWS} UNION ALL SELECT 'pm25', * FROM {AIR_ROWS})"""

READING_KEY = """concat_ws(':', metric, rounded_lat, rounded_lon,
    CASE metric WHEN 'rain' THEN strftime(date, '%Y%m%d') ELSE strftime(date, '%Y-%m-%d') END)"""


def trailing_mean(outer_alias: str, rain: str = RAIN_ROWS) -> str:
    """Compute mean rainfall for the outer row's cell over the eight days ending on its date."""
    return f"""(
        SELECT {decimal_mean("r.value")} FROM {rain} r
        WHERE r.rounded_lat = {outer_alias}.rounded_lat AND r.rounded_lon = {outer_alias}.rounded_lon
            AND r.date BETWEEN {outer_alias}.date - 7 AND {outer_alias}.date)"""


def features(
    tickets: str = "staged_tickets",
    rain: str = RAIN_ROWS,
    air: str = AIR_ROWS,
    calendar: str = "holidays",
) -> str:
    """Build feature rows from clean tickets, with tags as lists."""
    return f"""
        SELECT {CLEAN_TICKET_COLUMNS}, {in_holiday_week("t.date", calendar)} AS holiday_this_week,
            coalesce({rounded(trailing_mean("t", rain))}, 0) AS avg_precipitation_7days,
            coalesce({rounded("a.value")}, 0) AS pm2_5
        FROM {with_cell(f"(SELECT DISTINCT * FROM {tickets})")} t
        JOIN {latest_readings(air)} a USING (rounded_lat, rounded_lon, date)"""


def with_change_type(current: str, previous: str) -> str:
    """Label each current feature row as inserted, updated or unchanged relative to `previous`."""
    return f"""
        SELECT now.*,
            CASE WHEN was.pm2_5 IS NULL THEN 'inserted'
                 WHEN was.pm2_5 = now.pm2_5
                     AND was.avg_precipitation_7days = now.avg_precipitation_7days THEN 'unchanged'
                 ELSE 'updated'
            END AS change
        FROM ({current}) now LEFT JOIN ({previous}) was USING ({CLEAN_TICKET_COLUMNS})"""


def _parse_responses(
    responses: str, series_cols: str, schema_mismatch: str, value_predicate: str
) -> str:
    return f"""(
        SELECT *, lat AS rounded_lat, lon AS rounded_lon,
            response_id = max(response_id) OVER (PARTITION BY lat, lon) AS newest,
            CASE WHEN status IS NULL THEN 'no_answer'
                 WHEN status <> 200 THEN 'bad_status'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                 WHEN {schema_mismatch} OR len(list_filter(items, lambda v:
                     json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))) > 0
                     THEN 'bad_shape'
                 WHEN len(list_filter(items, lambda v: try_cast(v AS DOUBLE) {value_predicate})) = 0
                     THEN 'no_values'
            END AS reason
        FROM (
            SELECT *, {series_cols}
            FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {responses})
        ))"""


_RAIN_PATH = "$.properties.parameter.PRECTOTCORR"
PARSED_RAIN = _parse_responses(
    "rain_responses",
    f"json_keys(doc, '{_RAIN_PATH}') AS labels, json_extract(doc, '{_RAIN_PATH}.*') AS items",
    f"json_type(doc, '{_RAIN_PATH}') IS DISTINCT FROM 'OBJECT'",
    "<> -999",
)
PARSED_AIR = _parse_responses(
    "air_responses",
    """json_extract_string(doc, '$.hourly.time[*]') AS labels,
        json_extract(doc, '$.hourly.pm2_5[*]') AS items""",
    """json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
        OR json_type(doc, '$.hourly.pm2_5') IS DISTINCT FROM 'ARRAY'
        OR len(labels) <> len(items)""",
    "IS NOT NULL",
)


def _unnest_entries(parsed: str) -> str:
    return f"""(
        SELECT response_id, rounded_lat, rounded_lon, newest, unnest(labels) AS label,
            try_cast(unnest(items) AS DOUBLE) AS value, unnest(range(len(items)))::INT AS position
        FROM {parsed} WHERE reason IS NULL)"""


RAIN_ENTRIES = f"""(
    SELECT *, {parse_compact_date("label")} AS date FROM {_unnest_entries(PARSED_RAIN)}
    WHERE date IS NOT NULL AND value <> -999)"""

_LOCAL_TIME = parse_strict_timestamp(
    "label", r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d", "%Y-%m-%dT%H:%M"
)
AIR_HOURS = f"""(
    SELECT *, {_LOCAL_TIME} AS local_time FROM {_unnest_entries(PARSED_AIR)}
    WHERE local_time IS NOT NULL)"""

# Daily readings from each cell's latest response.
FETCHED_RAIN = (
    f"(SELECT rounded_lat, rounded_lon, date, value FROM {RAIN_ENTRIES} WHERE newest)"
)
FETCHED_AIR = f"""(
    SELECT rounded_lat, rounded_lon, local_time::DATE AS date, {decimal_mean("value")} AS value
    FROM {AIR_HOURS} WHERE newest GROUP BY ALL)"""
FETCHED_READINGS = f"""(
    SELECT 'rain' AS metric, * FROM {FETCHED_RAIN}
    UNION ALL SELECT 'pm25', * FROM {FETCHED_AIR})"""
