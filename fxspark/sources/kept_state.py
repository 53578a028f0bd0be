"""State folders of resumable jobs, each tied to the files that its job has read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FILE_COLUMNS = ("file_path", "file_size", "file_modification_time")
INPUTS_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, state bigint"


def _files(tables: list[DataFrame], grows: bool) -> DataFrame:
    """Name, size and time of every file behind ``tables``; no column of theirs is read."""
    columns = [F.col(f"_metadata.{name}") for name in FILE_COLUMNS]
    files = [table.select(*columns).distinct() for table in tables]
    return reduce(DataFrame.unionByName, files).withColumn("_grows", F.lit(grows))


def matching_state(spark: SparkSession, folder: str, fixed: list[DataFrame], growing: list[DataFrame]) -> str:
    """The state folder inside ``folder`` that fits the tables as they are now.

    The last state goes on while the ``fixed`` tables keep exactly their files
    and the ``growing`` ones at most gain some. Otherwise a new, empty state
    begins; older ones stay untouched.
    """
    try:
        inputs = spark.read.schema(INPUTS_SCHEMA).parquet(f"{folder}/inputs")
    except AnalysisException:
        inputs = spark.createDataFrame([], INPUTS_SCHEMA)
    last = inputs.agg(F.max("state")).first()[0] or 0
    known = inputs.where(F.col("state") == last)
    current = _files(fixed, False).unionByName(_files(growing, True))
    both = current.join(known, list(FILE_COLUMNS), "full_outer")
    is_new = F.col("state").isNull()
    change = both.agg(
        F.count_if(is_new).alias("new"),
        F.count_if(F.col("_grows").isNull() | (is_new & ~F.col("_grows"))).alias("unfit"),
    ).first()
    state = last + 1 if change["unfit"] or last == 0 else last
    if state != last or change["new"]:
        added = current if state != last else both.where(is_new)
        added.select(*FILE_COLUMNS, F.lit(state).cast("bigint").alias("state")).repartition(1).write.mode(
            "append"
        ).parquet(f"{folder}/inputs")
    return f"{folder}/state-{state}"
