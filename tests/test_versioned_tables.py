import pytest
from pyspark.sql import functions as F

from ledgerflow.sources import sinks


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_versions_stay_readable(spark, tmp_path):
    table = str(tmp_path / "t")
    assert sinks.current_version(spark, table) is None
    with pytest.raises(FileNotFoundError):
        sinks.read_versioned(spark, table)
    assert [sinks.write_table(spark.range(a, b), table, mode) for a, b, mode in [(0, 3, "append"), (3, 5, "append"), (9, 10, "overwrite")]] == [0, 1, 2]
    assert [_ids(sinks.read_versioned(spark, table, v)) for v in (0, 1, 2, None)] == [[0, 1, 2], [0, 1, 2, 3, 4], [9], [9]]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_stop_between_files_and_snapshot(spark, tmp_path, monkeypatch, mode):
    table = str(tmp_path / "t")
    sinks.write_table(spark.range(3), table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_rename_new", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.write_table(spark.range(10, 20), table, mode)
    assert _ids(sinks.read_versioned(spark, table)) == [0, 1, 2]
    sinks.write_table(spark.range(3, 4), table)
    assert _ids(sinks.read_versioned(spark, table)) == [0, 1, 2, 3]


def test_failed_task_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "t")
    sinks.write_table(spark.range(3), table)
    broken = spark.range(100).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made-up failure"):
        sinks.write_table(broken, table)
    assert _ids(sinks.read_versioned(spark, table)) == [0, 1, 2]


def test_two_writers_lose_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    sinks.write_table(spark.range(1), table)
    rename, others = sinks._rename_new, [spark.range(1, 2)]

    def other_writer_first(*args):
        if others:
            sinks.write_table(others.pop(), table)
        return rename(*args)

    monkeypatch.setattr(sinks, "_rename_new", other_writer_first)
    assert sinks.write_table(spark.range(2, 3), table) == 2
    assert _ids(sinks.read_versioned(spark, table)) == [0, 1, 2]
