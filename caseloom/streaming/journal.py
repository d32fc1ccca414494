"""Combine both change feeds into one stream and define the journal tables that record incoming changes."""

from pyspark.sql import DataFrame

from caseloom.schema import EVENT, EVENT_FEED, VALUE_FEED, Table
from caseloom.streaming.runner import StreamSetup

_FEEDS = (EVENT_FEED, VALUE_FEED)
BOTH_FEEDS = Table(
    "both_feeds", {"feed": "string", **EVENT_FEED.columns, **VALUE_FEED.columns}
)


def define_journal_table(feed: Table, name: str) -> Table:
    """Define an append-only table for a feed's rows, which may include duplicates."""
    return Table(name, feed.columns, optional=True, filed_by=(EVENT,))


def both_feeds(setup: StreamSetup) -> DataFrame:
    """Union the event and value feeds into one stream, with a ``feed`` column identifying each row's source."""
    events_df, values_df = (
        setup.arrivals(feed).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed in _FEEDS
    )
    return events_df.unionByName(values_df, allowMissingColumns=True)


def split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows from ``both_feeds`` into event changes and value changes."""
    events_df, values_df = (
        df.filter(f"feed = '{feed.name}'").select(*feed.columns) for feed in _FEEDS
    )
    return events_df, values_df
