from pyspark.sql.functions import spark_partition_id

from tabletalk.plans.feed_queries import read_feed
from tabletalk.session import checkpoint_root, new_run_folder


def test_run_folders_are_unique_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root + "/tabletalk/x-") and b.startswith(root + "/tabletalk/x-")


def test_feed_can_be_spread_over_more_tasks(spark, data_dir):
    stored = read_feed(spark, f"{data_dir}/sf0.001", "status_lines")
    lines = read_feed(spark, f"{data_dir}/sf0.001", "status_lines", spread=7)
    assert lines.select(spark_partition_id()).distinct().count() == 7
    assert lines.exceptAll(stored).isEmpty() and stored.exceptAll(lines).isEmpty()
