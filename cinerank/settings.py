"""Training settings and session-level helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# Default model settings: rank 10, 5 iterations,
# regularisation 0.01 (scaled by rating counts inside ALS), confidence
# weight 100 for implicit feedback, explicit and unconstrained, no shift,
# an 80/20 split seeded with 7856 and a default of 6 recommendations.
DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 5
DEFAULT_REG_PARAM = 0.01
DEFAULT_ALPHA = 100.0
DEFAULT_SEED = 7856
DEFAULT_TRAIN_FRACTION = 0.8
DEFAULT_N = 6
# Ratings are centred by this amount when implicit mode and the shift are on.
RATING_SHIFT = 2.5


@dataclass(frozen=True)
class TrainSettings:
    """Immutable model configuration; every ALS parameter is set explicitly.

    ``num_blocks`` of ``None`` lets the trainer size the ALS blocks from the
    number of ratings.  At each checkpoint the trainer deletes the shuffle files
    so far, so ``checkpoint_interval`` bounds its disk space; the model stays the same.
    """

    rank: int = DEFAULT_RANK
    max_iter: int = DEFAULT_MAX_ITER
    reg_param: float = DEFAULT_REG_PARAM
    alpha: float = DEFAULT_ALPHA
    implicit: bool = False
    nonnegative: bool = False
    shift: bool = False
    seed: int = DEFAULT_SEED
    train_fraction: float = DEFAULT_TRAIN_FRACTION
    num_blocks: int | None = None
    checkpoint_interval: int = 1

    def with_(self, **changes) -> "TrainSettings":
        return replace(self, **changes)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and stream checkpoints of this session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
    their tables and streaming checkpoints below it, and ``checkpoint()``
    uses it to cut lineage.  Only when the setting is absent and Spark runs in
    local mode (tests, a laptop) is a fresh local folder created and set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cinerank-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
