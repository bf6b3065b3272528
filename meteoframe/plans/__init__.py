"""End-to-end jobs.  Each takes ``(spark, data_dir)``, reads the delivered tables
from ``data_dir`` and returns its result as a lazy DataFrame."""

from meteoframe.plans import daily_jobs, observation_jobs

__all__ = ["daily_jobs", "observation_jobs"]
