"""Working folders live under the session's shared checkpoint folder."""

from reelhouse.session import fresh_dir, shared_dir


def test_fresh_folders_are_new_and_shared(spark):
    base = shared_dir(spark)
    a, b = fresh_dir(spark, "probe"), fresh_dir(spark, "probe")
    assert a != b
    assert a.startswith(base) and b.startswith(base)
    assert spark.sparkContext.getCheckpointDir()
