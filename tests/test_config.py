import os

import pytest

from clickscope import config


def test_fresh_dirs_live_under_the_shared_folder_and_differ(spark):
    root = config.shared_dir(spark)
    a, b = config.fresh_dir(spark, "x"), config.fresh_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_shared_folder_is_required():
    class NoFolder:
        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(RuntimeError):
        config.shared_dir(NoFolder())


def test_build_session_applies_recommended_settings(spark):
    session = config.build_session(conf={"spark.sql.shuffle.partitions": "8"})
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"


def test_staged_tables_can_be_removed_and_others_stay(spark, monkeypatch):
    monkeypatch.setattr(config, "_staged_paths", [])
    stored = config.fresh_dir(spark, "store")
    spark.range(3).write.parquet(stored)
    tables = [config.staged(spark.range(n), "part") for n in (2, 3)]
    folders = [os.path.dirname(t.inputFiles()[0]).removeprefix("file://") for t in tables]
    assert all(map(os.path.isdir, folders))
    config.remove_staged(spark)
    assert not any(map(os.path.exists, folders))
    assert spark.read.parquet(stored).count() == 3
    config.remove_staged(spark)
