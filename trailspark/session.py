"""Session settings the library relies on, and where it may write.

All timestamps are zone-less wall-clock times (``TIMESTAMP_NTZ``). Some
Spark date arithmetic still consults the session time zone, so jobs pin
``spark.sql.session.timeZone`` to UTC before they build a plan.

Intermediate tables and lineage cuts go under the shared folder named by
``spark.checkpoint.dir``. That setting belongs to the cluster; the library
only fills it in itself when it is unset on a local-mode session. Stored
loads, which later sessions reuse, go to the warehouse instead.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Make zone-sensitive date arithmetic behave as plain wall-clock math."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    On a local-mode session with neither set, a fresh private folder is
    created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="trailspark-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession) -> str:
    """Where loads that outlive a session are kept: the folder named by the
    setting ``spark.trailspark.store``, else one in the SQL warehouse."""
    own = spark.conf.get("spark.trailspark.store", None)
    return (own or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/trailspark_loads").rstrip("/")


#: Stored bytes of input for one task. Text in Parquet files grows about tenfold in memory.
BYTES_PER_TASK = 16 << 20


def partitions(df: DataFrame) -> int:
    """How many tasks should share the work on ``df``: one for every
    ``BYTES_PER_TASK`` of the files and tables it reads, and at least as many
    as the session shuffles to."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    read = sum(size for size in sizes if size < 1 << 60)  # larger ones stand for unknown sizes
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-read // BYTES_PER_TASK))


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value, so
    grouped pandas functions run on executors that do not have this library
    installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
