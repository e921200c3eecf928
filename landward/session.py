"""Session helpers: building a session, reading tables, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Settings read from the Spark session. Users set them with --conf at submit time.
CONF_ROOT = "spark.landward.root"
CONF_USER = "spark.landward.user"
CONF_STAMP = "spark.landward.stamp"
CONF_KEY = "spark.landward.key"
CONF_TWEAK = "spark.landward.tweak"


def build_session(app_name: str = "landward", master: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared work folder named by `spark.checkpoint.dir`.

    When the session names none and runs in local mode, a fresh folder is made and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="landward-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession, purpose: str) -> str:
    """A lake root: `spark.landward.root` if set, else a new folder in the shared work folder."""
    root = spark.conf.get(CONF_ROOT, None)
    if root:
        return root
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stamp_now() -> int:
    """The current minute as a yyMMddHHmm stamp."""
    return int(datetime.utcfromtimestamp(time.time()).strftime("%y%m%d%H%M"))


def load_user(spark: SparkSession) -> str:
    return spark.conf.get(CONF_USER, None) or spark.sparkContext.sparkUser()


def load_stamp(spark: SparkSession) -> int:
    value = spark.conf.get(CONF_STAMP, None)
    return int(value) if value else stamp_now()


def cipher_key(spark: SparkSession) -> tuple[bytes, bytes]:
    """Key and tweak from `spark.landward.key` / `spark.landward.tweak` (hex). No default key."""
    key_hex = spark.conf.get(CONF_KEY, None)
    if not key_hex:
        raise ValueError(f"set {CONF_KEY} to a 32-, 48- or 64-digit hex AES key")
    tweak_hex = spark.conf.get(CONF_TWEAK, None) or ""
    return bytes.fromhex(key_hex), bytes.fromhex(tweak_hex)
