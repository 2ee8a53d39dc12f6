"""Continuous ingestion of delivered sales files."""

from martforge.streaming.feed_stream import FEED_LINE_SCHEMA, FeedStreamTables, run_feed_stream

__all__ = ["FEED_LINE_SCHEMA", "FeedStreamTables", "run_feed_stream"]
