"""Where jobs keep intermediate and output files.

Everything a job writes lives under one shared folder: ``spark.checkpoint.dir``
when the cluster names one, else a ``_pipecheck`` folder inside
``spark.sql.warehouse.dir``. Each job run takes its own sub-folder, so two runs
never touch each other's files and nothing machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def refuse_local_folder(master: str, folder: str) -> None:
    """Refuse a machine-local folder for job output when executors run on other machines."""
    if not master.startswith("local") and folder.startswith(("file:", "/")):
        raise ValueError(f"set spark.checkpoint.dir to shared storage: executors may not see {folder}")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, setting the checkpoint dir if unset."""
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        refuse_local_folder(spark.sparkContext.master, warehouse)
        root = warehouse.rstrip("/") + "/_pipecheck"
        try:
            spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        except Exception:
            pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder, unique to this run, for the tables and checkpoints of one job."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


class Guard(ValueError):
    """Raised when a job is pointed at the production environment."""


def refuse_production(env: str | None) -> None:
    """Refuse any read or write whose environment is production.

    Case and surrounding white space are ignored. This catches mistakes; it is not
    access control.
    """
    if env is not None and env.strip().lower() == "production":
        raise Guard("refusing to touch the production environment")
