"""Output folders of jobs that run again and again.

Every run writes a folder of its own with Spark's ordinary writers, and readers
take the latest one that is complete: Spark puts a ``_SUCCESS`` file into a
folder when all of it is written.  A run that fails or is killed is never seen,
and no run touches the output of another.  One job at a time should write to a
place; of two, the later one replaces what the earlier one wrote.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def complete_runs(spark: SparkSession, root: str, last: str = "") -> list[str]:
    """Folders of the complete runs below ``root`` (which may hold ``*``), oldest first.

    ``last`` names the table that a run of several tables writes last.
    """
    fs, pattern = _path(spark, "/".join(x for x in (root, "run-*", last, "_SUCCESS") if x))
    levels = 2 if last else 1
    found = []
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        for _ in range(levels):
            folder = folder.getParent()
        found.append(folder.toString())
    return sorted(found)


def latest_run(spark: SparkSession, root: str, last: str = "") -> str:
    """The folder of the latest complete run; an error if there is none."""
    found = complete_runs(spark, root, last)
    if not found:
        raise FileNotFoundError(f"no complete output in {root}")
    return found[-1]


def new_run(spark: SparkSession, root: str, last: str = "") -> str:
    """A new folder, whose name sorts after those of all complete runs."""
    found = complete_runs(spark, root, last)
    number = int(found[-1].rsplit("/run-", 1)[1][:12]) + 1 if found else 1
    return f"{root}/run-{number:012d}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run itself has created."""
    fs, folder = _path(spark, path)
    if fs.exists(folder):
        fs.delete(folder, True)


def read_json(spark: SparkSession, path: str) -> dict:
    """The first JSON object in a small text file."""
    fs, file = _path(spark, path)
    stream = fs.open(file)
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()
