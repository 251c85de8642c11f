from tidewater.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_jobs_render_times_in_utc(spark):
    from tidewater.session import use_utc

    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
