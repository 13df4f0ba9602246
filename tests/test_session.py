import pytest

from termgrid.session import overridden

SETTING = "spark.sql.files.maxRecordsPerFile"


def test_overlapping_overrides_restore_original_value_after_last_exit(spark):
    first = overridden(spark, SETTING, "7")
    second = overridden(spark, SETTING, "7")
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SETTING) == "7"
    second.__exit__(None, None, None)
    assert spark.conf.get(SETTING, None) is None


def test_override_restores_original_value_on_exception(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), overridden(
        spark, "spark.sql.shuffle.partitions", "3"
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
