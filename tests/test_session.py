from ledgerflow.session import fresh_work_dir, shared_root


def test_work_dirs_live_under_the_shared_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
