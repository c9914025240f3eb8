"""Demand by place and time."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import clustering, forecasts, places, windows
from hailgrid.plans.incremental import restate_popular_places
from hailgrid.plans.rides import find_popular_places
from hailgrid.queries import definitions as sql
from hailgrid.sources import search_index
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups and drop-offs per cell in 15-minute sliding windows."""
    return places.count_events_by_place(read_feed(spark, data_dir, "ride_events"))


SLIDING_COUNT_SQL = (
    f"WITH {sql.WINDOW_COUNTS} SELECT cell, is_start, window_end_ms, cnt FROM counts"
)


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window counts that meet the popularity threshold, by cell ID."""
    return windows.threshold_counts(
        sliding_count(spark, data_dir), places.POPULAR_THRESHOLD
    )


THRESHOLD_COUNTS_SQL = f"{SLIDING_COUNT_SQL} WHERE cnt >= 20"


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of cells with at least 20 pick-ups or at least 20 drop-offs in a window."""
    return find_popular_places(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


POPULAR_PLACES_SQL = f"SELECT {sql.CELL_CENTRE}, window_end_ms, is_start, cnt FROM ({THRESHOLD_COUNTS_SQL})"


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search document for each popular place."""
    return search_index.index_documents(
        places.popular_places(sliding_count(spark, data_dir))
    )


def write_index_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the popular-place search documents as bulk index requests and read them back."""
    index = search_index.BulkFiles(new_scratch_dir(spark))
    index.write(index_documents(spark, data_dir))
    return index.current_documents(spark)


INDEX_DOCUMENTS_SQL = f"""
SELECT concat_ws('_', doc_time, doc_location, doc_is_start) AS doc_id, * FROM (
    SELECT window_end_ms::VARCHAR AS doc_time, lat::VARCHAR || ',' || lon::VARCHAR AS doc_location,
        is_start::VARCHAR AS doc_is_start, cnt::VARCHAR AS doc_cnt
    FROM ({POPULAR_PLACES_SQL}))"""


def popular_places_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popular places whose counts were restated because of late-arriving events."""
    return restate_popular_places(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


POPULAR_PLACES_RESTATEMENT_SQL = f"""WITH {sql.WINDOW_COUNTS}
SELECT cell, is_start, window_end_ms, on_time_cnt, cnt, on_time_cnt < 20 AS newly_popular
FROM counts WHERE cnt >= 20 AND cnt > on_time_cnt"""


def top_places_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest cells per window and event type."""
    return places.find_top_places(sliding_count(spark, data_dir))


TOP_PLACES_PER_WINDOW_SQL = f"""WITH {sql.WINDOW_COUNTS}
SELECT window_end_ms, is_start,
    (row_number() OVER (PARTITION BY window_end_ms, is_start ORDER BY cnt DESC, cell))::INT AS rank, cell, cnt
FROM counts QUALIFY rank <= 10"""


def popular_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's streaks of consecutive popular windows, with their start, length and peak."""
    return places.find_popular_streaks(sliding_count(spark, data_dir))


POPULAR_STREAKS_SQL = f"""WITH {sql.WINDOW_COUNTS}, gaps AS (
    SELECT *, window_end_ms - lag(window_end_ms) OVER (PARTITION BY cell, is_start ORDER BY window_end_ms) AS gap
    FROM counts WHERE cnt >= 20),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY cell, is_start ORDER BY window_end_ms) AS streak
    FROM gaps)
SELECT cell, is_start, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS windows,
    max(cnt) AS peak_cnt, first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS peak_end_ms
FROM numbered GROUP BY cell, is_start, streak"""


def popular_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent popular cells in each window into one row per connected component."""
    return places.find_popular_regions(sliding_count(spark, data_dir))


POPULAR_REGIONS_SQL = f"""WITH RECURSIVE {sql.WINDOW_COUNTS}, popular AS (FROM counts WHERE cnt >= 20), reach AS (
    SELECT window_end_ms, is_start, cell, cnt, cell AS reached FROM popular
    UNION
    SELECT window_end_ms, is_start, r.cell, r.cnt, p.cell FROM reach r JOIN popular p USING (window_end_ms, is_start)
    WHERE abs(reached % 320 - p.cell % 320) <= 1 AND abs(reached // 320 - p.cell // 320) <= 1)
SELECT window_end_ms, is_start, first_cell, count(*) AS cells, sum(cnt)::BIGINT AS cnt
FROM (SELECT window_end_ms, is_start, cell, cnt, min(reached) AS first_cell FROM reach GROUP BY ALL) GROUP BY ALL"""


def heatmap_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily heatmaps at seven zoom levels."""
    return places.build_heatmap_levels(read_feed(spark, data_dir, "ride_events"))


HEATMAP_LEVELS_SQL = f"""WITH {sql.CITY_EVENTS}, tiled AS (
    SELECT is_start, {sql.utc_day("event_time")} AS event_day, level::INT AS level, (1 << level)::INT AS side,
        cell % 320 // side AS tile_x, cell // 320 // side AS tile_y
    FROM city_events, range(7) AS r(level))
SELECT event_day, level, tile_x, tile_y,
    (-74.25 + (tile_x + 0.5) * side / 512)::FLOAT AS lon, (40.5 + (tile_y + 0.5) * side / 512)::FLOAT AS lat,
    count(*) FILTER (is_start) AS pickups, count(*) FILTER (NOT is_start) AS dropoffs
FROM tiled GROUP BY ALL"""


def cell_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's hourly running balance of drop-offs minus pick-ups."""
    return places.compute_cell_balance(read_feed(spark, data_dir, "ride_events"))


CELL_BALANCE_SQL = f"""WITH {sql.CITY_EVENTS}, hourly AS (
    SELECT cell, {sql.period_start("event_time", 3600)} AS hour_start,
        count(*) FILTER (is_start) AS pickups, count(*) FILTER (NOT is_start) AS dropoffs
    FROM city_events GROUP BY ALL)
SELECT *, (sum(dropoffs - pickups) OVER (PARTITION BY cell ORDER BY hour_start))::BIGINT AS balance FROM hourly"""


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect popular cells whose pick-up count is at least three times their trailing average."""
    return places.detect_demand_surges(read_feed(spark, data_dir, "ride_events"))


DEMAND_SURGES_SQL = f"""WITH {sql.CITY_EVENTS}, quarters AS (
    SELECT cell, {sql.period("event_time", 900)} AS q, count(*) AS cnt FROM city_events WHERE is_start GROUP BY ALL)
SELECT a.cell, (a.q + 1) * 900000 AS window_end_ms, a.cnt, coalesce(sum(b.cnt), 0) / 8 AS baseline
FROM quarters a LEFT JOIN quarters b ON a.cell = b.cell AND a.q - b.q BETWEEN 1 AND 8
WHERE a.cnt >= 20 GROUP BY a.cell, a.q, a.cnt HAVING a.cnt >= 3 * baseline"""


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly pick-up hotspots using density-based clustering."""
    return clustering.find_density_clusters(read_feed(spark, data_dir, "ride_events"))


def taxi_stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 taxi stand locations by clustering pick-ups."""
    return clustering.fit_taxi_stands(read_feed(spark, data_dir, "ride_events"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's actual pick-ups and one-hour-ahead forecasts for the latest hours."""
    return forecasts.forecast_demand(read_feed(spark, data_dir, "ride_events"))


def popular_place_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the latest windows, predict the probability that each busy cell is popular 15 minutes later."""
    return forecasts.forecast_popular_places(read_feed(spark, data_dir, "ride_events"))
