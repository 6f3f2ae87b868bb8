"""Structured Streaming jobs over lab results: a continuous measurement load and a running daily volume."""

from omoplift.streaming.lab_volume import daily_volume, stream_daily_volume
from omoplift.streaming.measurements import read_lab_results_stream, stream_measurements

__all__ = ["daily_volume", "read_lab_results_stream", "stream_daily_volume", "stream_measurements"]
