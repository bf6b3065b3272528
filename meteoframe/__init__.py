"""meteoframe: weather and station analytics as composable Spark DataFrame jobs.

The package turns raw weather deliveries (long-format observation records, a
fixed-width station catalogue, daily weather text files and an area code list)
into typed tables, per-station and per-site statistics, geographic clusters and
chart-ready tables.  Every operator is a plain function from DataFrames to a
DataFrame built from Spark SQL expressions, so Catalyst plans, prunes and
distributes the work; nothing is computed on the Spark driver except the k
cluster centres of a k-means fit.

Layout:
    sources    readers that turn raw lines and text fields into typed tables
    functions  column expressions shared by the operators (parsing, units, colours)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs that read a data folder and return a result
    streaming  Structured Streaming and incremental versions of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
