from threading import Barrier

import pytest

from milkshed.session import run_concurrently, default_setting, create_literal_df
from tests.support import collect_rows


def test_concurrent_jobs_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def set_and_read_properties(name):
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, set_and_read_properties, "abc") == [
        ("yes", "a"),
        ("yes", "b"),
        ("yes", "c"),
    ]


def test_failed_job_does_not_cancel_other_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_create_literal_df_uses_schema_types(spark):
    df = create_literal_df(
        spark,
        [{"name": 'it\'s "é"', "size": 2**40}, {"name": ""}],
        "name string, size bigint",
    )
    assert collect_rows(df) == [('it\'s "é"', 2**40), ("", None)]


def test_default_setting_is_reentrant_and_preserves_explicit_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_setting(session, conf_key, "32"):
        with default_setting(session, conf_key, "32"):
            pass
        assert session.conf.get(conf_key) == "32"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "0")
    with default_setting(session, conf_key, "32"):
        assert session.conf.get(conf_key) == "0"
    assert session.conf.get(conf_key, None) == "0"
