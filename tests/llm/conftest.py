from unittest.mock import patch

import pytest

from tests.support import changed_settings


@pytest.fixture
def salted(spark):
    """Lower the hot-key threshold to force salting on small data, and disable automatic broadcast joins."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with changed_settings(spark, settings), patch(
        "lentigo.llm.joins.ROWS_PER_SLICE", 3
    ):
        yield
