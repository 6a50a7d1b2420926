"""Tests for the shared directory and temporary Spark configuration defaults."""

from unittest.mock import MagicMock

import pytest

from quotegauge.session import (
    CHECKPOINT_DIR_KEY,
    use_default_settings,
    get_shared_dir,
    create_temp_path,
)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_temp_path(spark, "job")
    second_path = create_temp_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_spark)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark, configure):
    configure("spark.example.chosen", "by the caller")
    keys = ("spark.example.chosen", "spark.example.open")
    with use_default_settings(spark, dict.fromkeys(keys, "default")):
        assert [spark.conf.get(key) for key in keys] == ["by the caller", "default"]
    assert [spark.conf.get(key, None) for key in keys] == ["by the caller", None]
