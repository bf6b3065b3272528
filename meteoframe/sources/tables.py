"""Location of the delivered tables inside a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Names of the delivered weather tables; each is one Parquet dataset in the folder.
OBSERVATIONS_TABLE = "weather_obs"
STATIONS_TABLE = "station_text"
DAILY_TABLE = "daily_text"
AREAS_TABLE = "area_lines"
OBSERVATION_FILES_TABLE = "obs_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table (a Parquet file or folder) from ``data_dir``.

    Nothing is selected or cached here: each job's projection and filters reach
    the Parquet scan, so only the columns a job uses are read.
    """
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; where none is set, one in the warehouse is.

    On a cluster both lie on storage that the driver and all executors share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the work folder that no other run uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Later steps then start from files whose size Spark knows, also after an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
