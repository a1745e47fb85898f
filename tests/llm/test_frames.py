"""Staged tables."""

import time

from sluice.llm.frames import SHUFFLE_CLEANUP, staged


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {x for x in files.mkString("\n").split("\n") if "/shuffle_" in x}


def test_staged_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = staged(spark.range(5000).repartition(7, "id").groupBy("id").count(), "shuffled")
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left and rows.count() == 5000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
