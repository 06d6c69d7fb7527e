"""Session helpers: the shared work folder and a local session for development.

Jobs that must cut lineage or keep state write under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a
local session, as in tests) is a fresh local folder chosen and set.
"""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# spark.checkpoint.dir is a core setting that cannot change in a running
# session, so a folder chosen for a local session is kept under this key.
LOCAL_ROOT_SETTING = "ridelake.local.checkpoint.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, chosen locally only if missing."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.conf.get(LOCAL_ROOT_SETTING, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ridelake-checkpoints-")
        spark.conf.set(LOCAL_ROOT_SETTING, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/ridelake/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def local_session(app_name: str = "ridelake", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g"):
    """A local session configured like the production jobs (AQE on, UI off).

    In local mode the driver JVM runs every task, so its heap is the one
    memory setting that matters.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive lost executors, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
