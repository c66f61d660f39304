import pytest

from starcast.session import holding

CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_config_is_restored_when_outermost_context_exits_even_on_error(spark):
    with pytest.raises(OSError), holding(spark, CONF_KEY, "4"):
        with holding(spark, CONF_KEY, "4"):
            pass
        assert spark.conf.get(CONF_KEY) == "4"
        raise OSError
    assert spark.conf.get(CONF_KEY, None) is None
