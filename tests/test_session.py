"""Session helpers: scratch folders under the checkpoint folder."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from keyedflow.session import SHUFFLE_CLEANUP_CONF, checkpoint_root, releasing_shuffles, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_shuffle_files_are_removed_after_a_checkpoint(spark):
    def shuffle_files():
        env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", env.blockManager().diskBlockManager().getAllFiles().mkString(" ")))

    checkpoint_root(spark)
    earlier, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with releasing_shuffles(spark):
        kept = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
    until = time.monotonic() + 20
    while shuffle_files() - earlier and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - earlier
    assert sum(r["count"] for r in kept.collect()) == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
