"""Input ordering and watermark tracking for streaming jobs.

A row's *position* is a sequence number or an arrival time in microseconds. Every position below the job's
*watermark* (``mark``) has been processed. With multiple feeds or topic shards, the slowest one sets the watermark.
A row that arrives below the watermark is *late*: the job has already emitted results that exclude it. Null
positions sort first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, unix_micros

from hailgrid.functions.clock import SlidingWindows, to_micros

START, END = -(2**63), 2**63


def is_below_watermark(position: Column, watermark: int) -> Column:
    return lit(False) if watermark == START else position <= watermark - 1


@dataclass(frozen=True)
class Order:
    """A job's required input ordering. Defaults to one feed in which equal positions arrive in the same micro-batch.

    ``feed`` identifies a row's feed or shard, and ``feeds`` lists those to wait for even before they produce a row.
    ``mark_at`` maps the position all feeds have reached to a watermark. With ``holds_back``, rows are buffered until
    the watermark passes them. With ``closes``, the end of input advances the watermark past all positions.
    """

    position: Column
    feed: Column | None = None
    feeds: Sequence[str | int] = ()
    mark_at: Callable[[int], int] = lambda position: position + 1
    holds_back: bool = False
    closes: bool = False

    @classmethod
    def by_arrival(cls) -> "Order":
        return cls(unix_micros("arrived_at"))

    @classmethod
    def merging(
        cls, position: Column, feed: Column, feeds: Sequence[str | int]
    ) -> "Order":
        """Merge ordered feeds that arrive independently. Equal positions may span micro-batches."""
        return cls(
            position,
            feed,
            feeds,
            lambda min_position: min_position,
            holds_back=True,
            closes=True,
        )

    @classmethod
    def closing(
        cls,
        time_col: str,
        windows: SlidingWindows,
        delay: timedelta,
        max_out_of_order: timedelta,
    ) -> "Order":
        """Allow out-of-order rows between window close times. Each window closes ``delay`` after it ends."""

        def get_last_close_time(position: int) -> int:
            cutoff = position - to_micros(max_out_of_order)
            return cutoff - (cutoff - to_micros(windows.length + delay)) % to_micros(
                windows.slide
            )

        return cls(unix_micros(time_col), mark_at=get_last_close_time, closes=True)


@dataclass(frozen=True)
class Progress:
    """The watermark, the highest position ``reached`` per feed, and an earlier snapshot used to detect idle feeds."""

    mark: int = START
    reached: Mapping[str, int] = field(default_factory=dict)
    then: int | None = None
    reached_then: Mapping[str, int] = field(default_factory=dict)

    def advanced(
        self,
        order: Order,
        batch_max_positions: Mapping[str, int],
        now: int,
        idle: timedelta,
    ) -> "Progress":
        """Return the progress after a micro-batch, given its max position per feed and start time in microseconds.

        A feed that has not advanced for ``idle`` is assumed to have reached the highest position in the snapshot.
        """
        positions = dict.fromkeys(map(str, order.feeds), START) | dict(self.reached)
        positions |= {
            name: max(position, positions.get(name, START))
            for name, position in batch_max_positions.items()
        }
        timeout_elapsed = self.then is None or now - self.then >= to_micros(idle)
        idle_feeds = {
            name
            for name, position in self.reached_then.items()
            if timeout_elapsed and positions[name] == position
        }
        min_position = min(
            max(self.reached_then.values()) if name in idle_feeds else positions[name]
            for name in positions
        )
        snapshot = (
            (now, positions) if timeout_elapsed else (self.then, self.reached_then)
        )
        return Progress(
            max(self.mark, order.mark_at(min_position)), positions, *snapshot
        )
