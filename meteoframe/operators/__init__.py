"""DataFrame -> DataFrame building blocks for the weather jobs."""

from meteoframe.operators import charts, daily, observations, skew

__all__ = ["charts", "daily", "observations", "skew"]
