"""Spatiotemporal aggregation on Spark: daily film permit and complaint counts around city blocks."""

from geopanel.study import Study

__all__ = ["Study"]
