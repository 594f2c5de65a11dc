"""Tests for the distributions, constraints and reproducibility of synthetic data."""

from datetime import timedelta

import numpy as np
import pytest

from aislewise.functions.calendar import TimeWindow
from aislewise.queries import AS_OF
from aislewise.sources.schemas import EVENTS, PRODUCTS, SEARCHES, USERS
from aislewise.sources.tables import ShopData
from tests import synthetic
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def users(spark):
    return USERS.require(synthetic.generate_users(spark, 3000, AS_OF))


@pytest.fixture(scope="module")
def products(spark):
    return PRODUCTS.require(synthetic.generate_products(spark, 400))


def relative_frequencies(values) -> dict:
    return values.value_counts(normalize=True).to_dict()


def test_users_and_products_satisfy_constraints(users, products):
    users_pdf = users.toPandas()
    products_pdf = products.toPandas()
    assert users_pdf["user_id"].is_unique and products_pdf["product_id"].is_unique
    assert users_pdf["user_id"].str.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}").all()
    tenure_days = (AS_OF - users_pdf["signup_date"]).dt.days
    assert tenure_days.between(0, 365).all() and tenure_days.mean() == pytest.approx(
        182, abs=8
    )
    assert set(products_pdf["category"]) == set(synthetic.PRICE_RANGES)
    for category, prices in products_pdf.groupby("category")["price"]:
        assert prices.between(*synthetic.PRICE_RANGES[category]).all()


def test_events_match_expected_distribution(users, products):
    generated = EVENTS.require(
        synthetic.generate_events(users, products, AS_OF, per_user=20)
    )
    events = (
        generated.join(users, "user_id")
        .join(products, "product_id")
        .toArrow()
        .to_pandas()
    )
    assert sorted(events["event_id"]) == list(range(1, 60_001))
    assert events["event_time"].between(events["signup_date"], AS_OF).all()
    assert relative_frequencies(events["event_type"]) == pytest.approx(
        synthetic.EVENT_MIX, abs=0.01
    )
    assert (events["user_id"].nunique(), events["product_id"].nunique()) == (3000, 400)


def test_churn_events_match_configured_churn_rates(users, products):
    generated = EVENTS.require(synthetic.generate_churn_events(users, products, AS_OF))
    events = generated.join(users, "user_id").toArrow().to_pandas()
    assert sorted(events["event_id"]) == list(range(1, len(events) + 1))
    assert (
        events["event_time"]
        .between(events["signup_date"], AS_OF + timedelta(days=1))
        .all()
    )
    assert events["user_id"].nunique() / 3000 == pytest.approx(0.6, abs=0.03)

    mature_cohort_events = events[events["signup_date"] < AS_OF - timedelta(weeks=8)]
    week = (
        mature_cohort_events["event_time"] - mature_cohort_events["signup_date"]
    ).dt.days // 7
    assert set(mature_cohort_events.groupby(["user_id", week]).size()) == {21, 35, 70}
    active_users = mature_cohort_events.groupby(week)["user_id"].nunique()
    expected_retention = np.cumprod(1 - np.array(synthetic.WEEKLY_CHURN))
    assert list(active_users / active_users[0]) == pytest.approx(
        expected_retention, abs=0.04
    )


def test_searches_match_expected_distribution(users):
    window = TimeWindow(AS_OF)
    searches = (
        SEARCHES.require(synthetic.generate_searches(users, window))
        .toArrow()
        .to_pandas()
    )
    per_user = searches.groupby("user_id").size()
    assert per_user.between(10, 30).all() and per_user.mean() == pytest.approx(
        20, abs=0.3
    )
    assert searches["search_time"].between(window.start, window.end).all()
    click_distribution = relative_frequencies(searches["clicked_product_ids"].map(len))
    assert click_distribution == pytest.approx(dict.fromkeys(range(4), 0.25), abs=0.01)
    for category, queries in searches.groupby("category")["search_query"]:
        assert set(queries) == set(synthetic.SEARCH_PHRASES[category])


@pytest.mark.parametrize(
    "generate", [synthetic.generate_events, synthetic.generate_churn_events]
)
def test_output_depends_on_seed_but_not_partitioning(spark, awkward_shop, generate):
    shop = ShopData(spark, awkward_shop)
    events = generate(shop.users, shop.products, AS_OF)
    repartitioned = generate(
        shop.users.repartition(5), shop.products.repartition(3), AS_OF
    )
    assert_same_rows(repartitioned, events)
    assert (
        not generate(shop.users, shop.products, AS_OF, seed=1)
        .exceptAll(events)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "generate",
    [
        lambda shop: synthetic.generate_events(shop.users, shop.products, AS_OF),
        lambda shop: synthetic.generate_churn_events(shop.users, shop.products, AS_OF),
        lambda shop: synthetic.generate_searches(shop.users, TimeWindow(AS_OF)),
    ],
)
def test_generated_rows_reference_existing_users(spark, any_shop, generate):
    generated = generate(ShopData(spark, any_shop))
    shop_users = ShopData(spark, any_shop).users
    assert generated.isEmpty() == shop_users.isEmpty()
    assert generated.join(shop_users, "user_id", "left_anti").isEmpty()
