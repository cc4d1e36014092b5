from strata.session import RECOMMENDED_CONF, run_folder, shared_dir


def test_shared_dir_follows_the_session(spark):
    folder = shared_dir(spark)
    assert folder and folder.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(folder)


def test_recommended_settings_are_valid(spark):
    for key, value in RECOMMENDED_CONF.items():
        assert isinstance(key, str) and isinstance(value, str)
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
