"""Tests that activity bitmasks unpack to exactly the periods in which a user has an event."""

from datetime import datetime, timedelta

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from aislewise.operators.presence import DAYS, WEEKS
from aislewise.sources.memory import create_local_df
from tests.compare import rows
from tests.shops import ONE_MICROSECOND, parse_time

VISIT_SCHEMA = "user_id string, event_time timestamp_ntz"
DAILY_VISITS = [
    ("guest", parse_time("2000-01-03") + timedelta(days=day)) for day in range(1000)
]


@pytest.mark.parametrize("grain", [DAYS, WEEKS], ids=["days", "weeks"])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "A", ""]), st.datetimes()), min_size=30)
)
@example(
    [
        *DAILY_VISITS,
        *(("eve", time - ONE_MICROSECOND) for _, time in DAILY_VISITS[::21]),
    ]
)
@example(
    [("a", datetime.min), ("a", datetime.max), ("a", parse_time("1969-12-31T23:59:59"))]
)
def test_bitmasks_encode_each_active_period_once(spark, grain, visits):
    packed = grain.pack(create_local_df(spark, visits, VISIT_SCHEMA))
    expected_periods = {
        (user, time.date() - timedelta(days=time.weekday() % grain.days))
        for user, time in visits
    }
    assert sorted(rows(grain.unpack(packed))) == sorted(expected_periods)


def test_packs_years_of_daily_activity_into_few_rows(spark):
    assert WEEKS.pack(create_local_df(spark, DAILY_VISITS, VISIT_SCHEMA)).count() == 3
