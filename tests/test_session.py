"""What the session settings do to scans and shuffles."""

import time

from strata.session import apply_conf


def test_shuffle_files_go_when_a_table_is_written(spark, tmp_path):
    apply_conf(spark)
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = blocks.getAllFiles().size()
    spark.range(0, 10_000, numPartitions=4).repartition(5, "id").write.parquet(str(tmp_path / "rows"))
    deadline = time.time() + 20
    while blocks.getAllFiles().size() > before and time.time() < deadline:
        time.sleep(0.2)
    assert blocks.getAllFiles().size() <= before


def test_a_task_scans_a_bounded_part_of_a_table(spark, tmp_path):
    """Spark counts each file as 4 MB at least, so a task takes at most eight of these."""
    apply_conf(spark)
    spark.range(0, 400, numPartitions=40).write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() >= 5
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
