"""The warehouse pipeline driven by Structured Streaming."""

from starmart.streaming.incremental import announce_arrival, start_incremental_load

__all__ = ["announce_arrival", "start_incremental_load"]
