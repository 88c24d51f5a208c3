"""Predict next-week user retention from an app's daily event logs, using Spark."""

from comeback.timeline import DEFAULT_TIMELINE, Slice, Timeline

__all__ = ["DEFAULT_TIMELINE", "Slice", "Timeline"]
