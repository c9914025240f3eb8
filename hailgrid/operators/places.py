"""Pick-up and drop-off aggregations by grid cell and time window.

Events are pre-aggregated per cell before any shuffle. Downstream data is bounded by the grid size and time range:
a cell has one row per window, and a window one row per cell, regardless of event volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    struct,
)

from hailgrid.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    SlidingWindows,
    to_millis,
    period_start,
    shift_timestamp,
    utc_day,
)
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.components import forward_neighbours, with_component
from hailgrid.operators.rides import cell_centers, city_events, city_pickups
from hailgrid.operators.windows import (
    ALLOWED_DELAY,
    window_close_time,
    explode_sliding_windows,
    with_tumbling_window,
    sliding_count,
    threshold_counts,
    top_k_per_group,
)
from hailgrid.workspace import materialize

POPULAR_THRESHOLD = 20
PLACE_KEY = ("cell", "is_start")


def count_events_by_place(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count events per cell, event type and sliding window: ``cell, is_start, window_end_ms, cnt``."""
    return sliding_count(city_events(events, city), PLACE_KEY, "event_time", windows)


def assign_windows(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Return one row per event and containing window, flagged ``on_time`` if it arrived before the window closed."""
    windowed = explode_sliding_windows(city_events(events, city), "event_time", windows)
    on_time = col("arrived_at") < window_close_time(delay)
    return windowed.select(
        *PLACE_KEY, "window_end_ms", "arrived_at", on_time.alias("on_time")
    )


def count_on_time_events(
    events: DataFrame,
    previous_counts: DataFrame,
    city: CityGrid,
    windows: SlidingWindows,
    delay: timedelta,
) -> DataFrame:
    """Count events that arrived before each window closed, as in ``count_events_by_place``, and add ``previous_counts``.

    Events in a pane that arrived between the same two close times are on time for the same windows, so they are
    pre-aggregated.
    """
    lag = windows.length + delay
    last_closing = shift_timestamp(
        period_start(shift_timestamp("arrived_at", -lag), windows.slide), lag
    ).alias("last_closing")
    pane = period_start("event_time", windows.pane).alias("pane")
    pane_counts = (
        city_events(events, city)
        .groupBy(*PLACE_KEY, pane, last_closing)
        .agg(count("*").alias("cnt"))
    )
    on_time = explode_sliding_windows(pane_counts, "pane", windows).filter(
        col("last_closing") < window_close_time(delay)
    )
    counts = on_time.select(previous_counts.columns).union(previous_counts)
    return counts.groupBy(*PLACE_KEY, "window_end_ms").agg(F.sum("cnt").alias("cnt"))


def popular_places(
    counts: DataFrame, city: CityGrid = CityGrid(), threshold: int = POPULAR_THRESHOLD
) -> DataFrame:
    """Return place counts of at least ``threshold``, with the coordinates of each cell's centre."""
    popular = cell_centers(threshold_counts(counts, threshold), city)
    return popular.select("lon", "lat", "window_end_ms", "is_start", "cnt")


def find_top_places(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest cells per window and event type, breaking ties by the lowest cell ID."""
    ranked = top_k_per_group(
        counts, ["window_end_ms", "is_start"], [desc("cnt"), "cell"], k
    )
    return ranked.select("window_end_ms", "is_start", "rank", "cell", "cnt")


def find_popular_streaks(
    counts: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    threshold: int = POPULAR_THRESHOLD,
) -> DataFrame:
    """Return one row per streak of consecutive popular windows for a place, with its length and earliest peak."""
    # Gaps and islands: the window end minus row number times slide is constant within a streak.
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*PLACE_KEY).orderBy("window_end_ms"))
        .cast("long")
    )
    streak_id = col("window_end_ms") - row_number * to_millis(windows.slide)
    return (
        threshold_counts(counts, threshold)
        .withColumn("run", streak_id)
        .groupBy(*PLACE_KEY, "run")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            count("*").alias("windows"),
            F.max("cnt").alias("peak_cnt"),
            min_by("window_end_ms", struct(-col("cnt"), "window_end_ms")).alias(
                "peak_end_ms"
            ),
        )
        .drop("run")
    )


def find_popular_regions(
    counts: DataFrame, city: CityGrid = CityGrid(), threshold: int = POPULAR_THRESHOLD
) -> DataFrame:
    """Return one row per connected component of popular cells in a window, linking cells that share an edge or corner."""
    keys = ["window_end_ms", "is_start"]
    width = city.cells.width
    popular = materialize(threshold_counts(counts, threshold))
    neighbours = popular.select(
        *keys,
        col("cell").alias("a"),
        explode(forward_neighbours("cell", width, 1)).alias("b")
    )
    edges = neighbours.join(popular.select(*keys, col("cell").alias("b")), [*keys, "b"])
    return (
        with_component(popular, "cell", edges, keys, width)
        .groupBy(*keys, col("component").alias("first_cell"))
        .agg(count("*").alias("cells"), F.sum("cnt").alias("cnt"))
    )


def _count_by_event_type(
    events: DataFrame, city: CityGrid, period: Column
) -> DataFrame:
    return (
        city_events(events, city)
        .groupBy("cell", period)
        .agg(
            count_if("is_start").alias("pickups"),
            count_if(~col("is_start")).alias("dropoffs"),
        )
    )


def build_heatmap_levels(
    events: DataFrame, city: CityGrid = CityGrid(), levels: int = 7
) -> DataFrame:
    """Count daily pick-ups and drop-offs per map tile. A tile at level ``n`` is ``2 ** n`` cells wide."""
    grid, level = city.cells, col("level")
    tiles = (
        _count_by_event_type(events, city, utc_day("event_time").alias("event_day"))
        .withColumn("level", explode(lit(list(range(levels)))))
        .groupBy(
            "event_day",
            "level",
            call_function("shiftright", grid.x("cell"), level).alias("tile_x"),
            call_function("shiftright", grid.y("cell"), level).alias("tile_y"),
        )
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    tile_width = call_function("shiftleft", lit(1), level)
    lon = grid.lon_at((col("tile_x") + 0.5) * tile_width).alias("lon")
    lat = grid.lat_at((col("tile_y") + 0.5) * tile_width).alias("lat")
    return tiles.select(
        "event_day", "level", "tile_x", "tile_y", lon, lat, "pickups", "dropoffs"
    )


def compute_cell_balance(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Count hourly pick-ups and drop-offs per cell, with cumulative drop-offs minus pick-ups as ``balance``."""
    hourly = _count_by_event_type(
        events, city, period_start("event_time", HOUR).alias("hour_start")
    )
    cumulative_window = (
        Window.partitionBy("cell")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly.withColumn(
        "balance", F.sum(col("dropoffs") - col("pickups")).over(cumulative_window)
    )


def detect_demand_surges(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    threshold: int = POPULAR_THRESHOLD,
    factor: float = 3,
    period: timedelta = QUARTER_HOUR,
    lookback: int = 8,
) -> DataFrame:
    """Find periods in which a cell's pick-up count reaches both ``threshold`` and ``factor`` times its ``baseline``.

    The baseline is the mean over the preceding ``lookback`` periods, including empty ones.
    """
    pickups = with_tumbling_window(city_pickups(events, city), "event_time", period)
    counts = pickups.groupBy("cell", "window_end_ms").agg(count("*").alias("cnt"))
    lookback_window = (
        Window.partitionBy("cell")
        .orderBy("window_end_ms")
        .rangeBetween(-lookback * to_millis(period), -1)
    )
    with_baseline = counts.withColumn(
        "baseline", coalesce(F.sum("cnt").over(lookback_window), lit(0)) / lookback
    )
    return threshold_counts(with_baseline, threshold).filter(
        col("cnt") >= factor * col("baseline")
    )
