"""Check a data feed against a control list that grows over time.

Both feeds have ``seq``, ``received_at`` and ``token``. Tokens are compared byte for byte; nulls never match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    lit,
    when,
)

from hailgrid.functions.clock import MICROSECOND, shift_timestamp
from hailgrid.operators.running import MAX, with_prefix_aggregate_as_of
from hailgrid.operators.skew import LookupTable, join_lookup

# Prefix prepended to the token to build the message for each status.
MESSAGE_PREFIXES = {
    "listed": "listed control: ",
    "controlled": "controlled: ",
    "accepted": "accepted ",
}

LISTING_TTL = timedelta(seconds=60)


def get_first_listings(control: DataFrame) -> DataFrame:
    """Return each listed token with the ``first_seq`` at which it was listed and its number of ``listings``."""
    listings = control.filter(col("token").isNotNull())
    return listings.groupBy("token").agg(
        F.min("seq").alias("first_seq"), count("*").alias("listings")
    )


def tag_control_status(
    control: DataFrame, data: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Tag every record of both feeds with a ``status`` and ``message``; no rows are dropped.

    A data record is controlled if its token was listed at or before its ``seq``, and accepted otherwise.
    Pass ``listings``, with ``token`` and ``first_seq``, if the list has entries that predate ``control``.
    """
    listings = get_first_listings(control) if listings is None else listings
    status = when(col("first_seq") <= col("seq"), "controlled").otherwise("accepted")
    joined = join_lookup(
        data.select("seq", "token"), listings.select("token", "first_seq"), ["token"]
    )
    tagged = joined.select("seq", "token", status.alias("status")).unionByName(
        control.select("seq", "token", lit("listed").alias("status"))
    )
    prefixes = create_map(
        *(lit(text) for entry in MESSAGE_PREFIXES.items() for text in entry)
    )
    return tagged.withColumn("message", concat(prefixes[col("status")], "token"))


def summarize_tokens(control: DataFrame, data: DataFrame) -> DataFrame:
    """For each listed token, count the data records accepted before its first listing and controlled from then on."""
    listings = LookupTable(get_first_listings(control), ["token"])
    is_controlled = col("seq") >= col("first_seq")
    status_counts = (
        listings.join(data.select("seq", "token"), "inner")
        .groupBy("token")
        .agg(
            count_if(~is_controlled).alias("accepted"),
            count_if(is_controlled).alias("controlled"),
        )
    )
    return listings.rows.join(status_counts, "token", "left").fillna(
        0, ["accepted", "controlled"]
    )


def tag_while_listed(
    control: DataFrame, data: DataFrame, ttl: timedelta = LISTING_TTL
) -> DataFrame:
    """Flag each data record as ``controlled``, with ``listed_at``, if its token was listed less than ``ttl`` earlier."""
    listings = control.filter(col("token").isNotNull()).select(
        "token", "received_at", lit(False).alias("is_data")
    )
    records = data.select("seq", "token", "received_at", lit(True).alias("is_data"))
    combined = records.unionByName(listings, allowMissingColumns=True)
    listed_at = when(~col("is_data"), col("received_at"))
    control_first_order = coalesce(
        shift_timestamp(listed_at, -MICROSECOND), "received_at"
    )
    with_latest = with_prefix_aggregate_as_of(
        combined, "latest", listed_at, MAX, ["token"], control_first_order
    ).filter("is_data")
    is_active = coalesce(
        col("received_at") < shift_timestamp("latest", ttl), lit(False)
    )
    return with_latest.select(
        "seq",
        "token",
        is_active.alias("controlled"),
        when(is_active, col("latest")).alias("listed_at"),
    )
