"""DuckDB expressions and common table expressions shared by the reference SQL statements."""


def km(lon: str, lat: str, to_lon: str, to_lat: str) -> str:
    east = f"84.237 * ({to_lon}::DOUBLE - {lon}::DOUBLE)"
    north = f"111.195 * ({to_lat}::DOUBLE - {lat}::DOUBLE)"
    return f"sqrt(({east}) * ({east}) + ({north}) * ({north}))"


def cell(lon: str, lat: str) -> str:
    x = f"least(floor(({lon}::DOUBLE + 74.25) * 512), 319)"
    y = f"least(floor(({lat}::DOUBLE - 40.5) * 512), 255)"
    return f"({y} * 320 + {x})::INT"


def block(lon: str, lat: str) -> str:
    x = f"least(floor(({lon}::DOUBLE + 74.25) * 32), 19)"
    y = f"least(floor(({lat}::DOUBLE - 40.5) * 32), 15)"
    return f"({y} * 20 + {x})::INT"


def period(time: str, seconds: int) -> str:
    return f"floor(epoch_us({time}) / {seconds}e6)::BIGINT"


def period_start(time: str, seconds: int) -> str:
    return f"to_timestamp({period(time, seconds)} * {seconds})"


def utc_day(time: str) -> str:
    return f"(DATE '1970-01-01' + {period(time, 86400)}::INT)"


# The isfinite check is needed because DuckDB skips range checks based on Parquet statistics, which exclude NaN.
IN_CITY = """(isfinite(start_lon + start_lat + end_lon + end_lat)
    AND start_lon BETWEEN -74.25 AND -73.625 AND start_lat BETWEEN 40.5 AND 41
    AND end_lon BETWEEN -74.25 AND -73.625 AND end_lat BETWEEN 40.5 AND 41)"""

TIEBREAK_ORDER = """taxi_id, start_time NULLS FIRST, end_time NULLS FIRST,
    start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST"""

CELL_CENTRE = "(-74.25 + (cell % 320 + 0.5) / 512)::FLOAT AS lon, (40.5 + (cell // 320 + 0.5) / 512)::FLOAT AS lat"

EVENTS = """events AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time,
        if(is_start, start_lon, end_lon) AS lon, if(is_start, start_lat, end_lat) AS lat
    FROM ride_events)"""

CITY_EVENTS = f"""{EVENTS}, city_events AS (
    SELECT *, {cell("lon", "lat")} AS cell, {block("lon", "lat")} AS block
    FROM events WHERE {IN_CITY} AND event_time IS NOT NULL)"""

WINDOW_COUNTS = f"""{CITY_EVENTS}, counts AS (
    SELECT cell, is_start, window_end_ms, count(*) AS cnt,
        count(*) FILTER (epoch_us(arrived_at) < (window_end_ms + 60000) * 1000) AS on_time_cnt
    FROM (SELECT *, ({period("event_time", 300)} + k) * 300000 AS window_end_ms FROM city_events, range(1, 4) AS r(k))
    GROUP BY ALL)"""

CITY_RIDES = f"""city_rides AS (
    SELECT *, {cell("end_lon", "end_lat")} AS cell, {cell("start_lon", "start_lat")} AS from_cell,
        {block("end_lon", "end_lat")} AS block, {block("start_lon", "start_lat")} AS from_block,
        {km("end_lon", "end_lat", "start_lon", "start_lat")} AS km,
        (floor(degrees(atan2(84.237 * (start_lon::DOUBLE - end_lon), 111.195 * (start_lat::DOUBLE - end_lat))))::INT
            + 360) % 360 AS direction,
        direction // 45 AS sector,
        if(is_start, NULL, (epoch_us(end_time) - epoch_us(start_time)) / 60e6) AS minutes
    FROM ride_events WHERE {IN_CITY}),
trips AS (FROM city_rides WHERE minutes IS NOT NULL),
starts AS (FROM city_rides WHERE is_start AND start_time IS NOT NULL)"""

# Least-squares regression coefficients for a group of trips aliased as t.
LINEAR_FIT = """if(max(t.km) - min(t.km) > 0.001, regr_intercept(t.minutes, t.km), NULL) AS intercept,
    if(max(t.km) - min(t.km) > 0.001, regr_slope(t.minutes, t.km), NULL) AS slope"""

PREDICTED_MINUTES = "floor(round(intercept + slope * km, 6))"

DROPOFFS = """dropoffs AS (
    FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL AND isfinite(end_lon) AND isfinite(end_lat))"""

PARSED_QUERIES = r"""typed AS (
    SELECT query_id, registered_at, coalesce(isfinite(point[1]) AND isfinite(point[2]), false) AS is_valid,
        if(is_valid, point[1], NULL) AS lon, if(is_valid, point[2], NULL) AS lat
    FROM (
        SELECT *, [
            TRY_CAST(regexp_extract(field, '^[ \t]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t]*$', 1) AS FLOAT)
            FOR field IN string_split(line, ',')] AS point
        FROM query_lines)),
queries AS (FROM typed WHERE is_valid)"""

RIDER_QUERIES = "queries AS (FROM point_queries WHERE isfinite(lon) AND isfinite(lat))"

PAIRS = f"""{DROPOFFS}, pairs AS NOT MATERIALIZED (
    SELECT query_id, registered_at, taxi_id, ride_id, end_time, arrived_at,
        {km("lon", "lat", "end_lon", "end_lat")} AS exact_km, exact_km::FLOAT AS km
    FROM queries, dropoffs)"""

WORDS = f"""words AS (
    SELECT *, ({period("received_at", 5)} + 1) * 5000 AS window_end_ms,
        unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '')"""

VALIDATED_LINES = r"""judged AS (
    SELECT *, CASE
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN NOT list_bool_and([regexp_full_match(v, '\d{1,18}') FOR v IN f[1:2]]) THEN 'bad_id'
        WHEN f[3] NOT IN ('START', 'END') THEN 'bad_kind'
        WHEN NOT list_bool_and([
            v = coalesce(strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), '') FOR v IN f[4:5]])
            THEN 'bad_time'
        WHEN NOT list_bool_and([regexp_full_match(v, '(-?\d+(\.\d+)?)?') FOR v IN f[6:9]]) THEN 'bad_coordinate'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, string_split(line, ',') AS f FROM ride_lines))"""
