"""Tests for temporary Spark configuration overrides."""

from contextlib import ExitStack

import pytest

from supplymart.session import overridden

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_override_stays_active_until_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(SETTING, None)
    with ExitStack() as stack:
        with overridden(spark, SETTING, "3"):
            stack.enter_context(overridden(spark, SETTING, "3"))
        assert spark.conf.get(SETTING) == "3"
    assert spark.conf.get(SETTING, None) == original_value


def test_override_restores_session_value_on_exception(spark, configure):
    configure(SETTING, "7")
    with pytest.raises(ValueError), overridden(spark, SETTING, "3"):
        raise ValueError
    assert spark.conf.get(SETTING) == "7"
