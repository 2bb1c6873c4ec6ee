"""Where jobs put the datasets and tables they write.

Jobs that materialise data write under the folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach). Each call
takes a fresh, uniquely named subfolder, so concurrent or repeated runs never
share output paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS prefix)"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/tourcube/{label}-{uuid.uuid4().hex[:16]}"
