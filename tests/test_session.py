from __future__ import annotations

import pytest

from starmart.session import get_size_setting_bytes, run_concurrently, unless_configured
from tests.support import session_settings


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("512b", 512), ("2k", 2048), ("1GB", 2**30)]
)
def test_size_settings_are_converted_to_bytes(spark, text, size):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    with session_settings(spark, {config_key: text}):
        assert get_size_setting_bytes(spark, config_key) == size


def test_defaults_apply_only_to_unset_configs_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with unless_configured(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [9, 1, 5]) == [
        9,
        1,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
