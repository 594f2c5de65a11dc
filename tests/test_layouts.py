"""Tests for the derived event layouts, which cluster events by key to enable file skipping."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from aislewise.plans.layouts import (
    extend_layouts,
    rebuild_layouts,
    write_type_product,
    write_week_user,
)
from aislewise.sources.schemas import EVENTS
from aislewise.sources.tables import ShopData


@pytest.mark.parametrize("write", [write_week_user, write_type_product])
def test_shuffles_only_event_columns(spark, awkward_shop, configure, write):
    configure("spark.sql.adaptive.enabled", False)
    step = Mock()
    write(step, ShopData(spark, awkward_shop).events)
    node = step.append.call_args.args[1]._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert sorted(node.schema().fieldNames()) == sorted(EVENTS.columns)
