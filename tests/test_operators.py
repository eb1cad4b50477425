"""Test the business rules on small inputs with hand-computed expected results."""

import itertools
from datetime import date
from decimal import Decimal

import pytest

from cratebook.operators import (
    billing,
    changes,
    cleaning,
    commissions,
    contacts,
    crates,
    filters,
    network,
    owners,
    performance,
    typos,
)
from tests.comparison import assert_same_rows, rows
from tests.records import (
    timestamp_at,
    invoice,
    make_invoices_df,
    order,
    make_orders_df,
    make_raw_df,
    update,
)


def compute_payouts(spark, owner_list, *invoices, scheme=commissions.STANDARD_SCHEME):
    orders = make_orders_df(spark, order(salesowners=owner_list))
    result = commissions.sales_commissions(
        orders, make_invoices_df(spark, *invoices), scheme
    )
    return [
        (name, None if total is None else str(total)) for name, total in rows(result)
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (owners.NORMALIZED_RULE, [("A", 1), ("B", 2), ("C", 4), ("D", 5), ("A", 6)]),
        (owners.PAYOUT_RULE, [("A", 1), ("B", 0), ("", 3), ("C,D", 4), ("A", 1)]),
        (owners.ROSTER_RULE, [("A", 1), (" B", 2), ("C,D", 4), ("A", 5)]),
        (
            owners.VERBATIM_RULE,
            [("A", 1), ("  B", 2), (" ", 3), (" C", 4), ("D", 5), (" A", 6)],
        ),
    ],
)
def test_explode_owners_parses_malformed_list_per_rule(spark, rule, expected):
    orders = make_orders_df(
        spark, order(salesowners="A,  B, , C,D, A"), order(salesowners=None)
    )
    assert (
        rows(owners.explode_owners(orders, rule), "salesowner", "owner_rank")
        == expected
    )


def test_commissions_pay_first_three_ranks_and_sort_descending(spark):
    assert compute_payouts(spark, "Di, Cy, Bo, Ada", invoice(), invoice("unknown")) == [
        ("Di", "6.00"),
        ("Cy", "2.50"),
        ("Bo", "0.95"),
        ("Ada", "0.00"),
    ]


def test_unparseable_amounts_yield_null_totals_sorted_last(spark):
    result = compute_payouts(spark, "Ada, Bo, Cy, Di", invoice(grossvalue="pending"))
    assert result == [("Di", "0.00"), ("Ada", None), ("Bo", None), ("Cy", None)]


def test_totals_are_rounded_once_half_away_from_zero(spark):
    assert compute_payouts(spark, "Ada", invoice(grossvalue="1675")) == [
        ("Ada", "1.01")
    ]
    assert compute_payouts(spark, "Ada", invoice(grossvalue="-1675")) == [
        ("Ada", "-1.01")
    ]
    assert compute_payouts(spark, "Ada", *[invoice(grossvalue="5")] * 10) == [
        ("Ada", "0.03")
    ]


def test_custom_scheme_overrides_rates_and_owner_parsing_rule(spark):
    scheme = commissions.CommissionScheme(
        [Decimal("0.1"), Decimal("0"), Decimal("0.01")], owners.NORMALIZED_RULE
    )
    assert compute_payouts(spark, "A, B, A", invoice()) == [
        ("A", "12.00"),
        ("B", "2.50"),
    ]
    assert compute_payouts(spark, "A, B, A", invoice(), scheme=scheme) == [
        ("A", "11.00"),
        ("B", "0.00"),
    ]


def test_duplicates_earn_commission_unless_deduplicated(spark):
    orders = make_orders_df(spark, order(), order())
    invoices = make_invoices_df(spark, invoice(), invoice(id="i2", vat="00"))
    assert rows(commissions.sales_commissions(orders, invoices)) == [
        ("Ada", Decimal(24))
    ]
    assert rows(commissions.deduplicated_commissions(orders, invoices)) == [
        ("Ada", Decimal(6))
    ]


def test_recent_orders_have_no_upper_bound_and_default_to_today(spark):
    days = ["29.06.20", "30.06.20", "01.07.21", "31.12.99", None]
    orders = make_orders_df(spark, *[order(day, order_date=day) for day in days])
    recent = filters.filter_recent_orders(orders, date(2021, 6, 30))
    assert rows(recent, "order_id") == [("30.06.20",), ("01.07.21",), ("31.12.99",)]
    assert rows(filters.filter_recent_orders(orders), "order_id") == [("31.12.99",)]


def test_clean_orders_accepts_custom_date_pattern(spark):
    records = make_raw_df(
        spark, "crate_orders", [order(order_date="2024/03/09"), order()]
    )
    cleaned = cleaning.clean_orders(records, date_pattern="yyyy/MM/dd")
    assert rows(cleaned, "order_date") == [(date(2024, 3, 9),), (None,)]


def test_order_lookup_ignores_omitted_filters(spark):
    orders = make_orders_df(
        spark, order("o1"), order("o2", crate_type="Wood"), order("o2")
    )
    assert contacts.look_up_orders(orders).count() == 3
    assert contacts.look_up_orders(orders, order_id="o2").count() == 2
    assert (
        contacts.look_up_orders(orders, order_id="o2", crate_type="Wood").count() == 1
    )


def test_owner_lists_sort_by_code_point_or_case_insensitively(spark):
    orders = make_orders_df(
        spark, order(salesowners="b, C, a, B"), order(salesowners="a")
    )
    for ignore_case, expected in [(False, "B, C, a, b"), (True, "a, B, b, C")]:
        company_owners = owners.company_sales_owners(orders, ignore_case=ignore_case)
        assert rows(company_owners, "list_salesowners", "owner_count") == [
            (expected, 4)
        ]


def test_percentages_round_half_up_and_are_null_for_zero_total(spark):
    orders = make_orders_df(spark, order(crate_type="Wood"), *[order()] * 15)
    assert_same_rows(
        crates.crate_type_share(orders), [("Wood", 1, 6.3), ("Plastic", 15, 93.8)]
    )
    assert rows(crates.crate_type_share(make_orders_df(spark, order(None)))) == [
        ("Plastic", 0, None)
    ]


def test_training_needs_sort_by_order_count_ascending(spark):
    records = [order(), order(), order(salesowners="Bo"), order(None, salesowners="Cy")]
    needs = performance.compute_training_needs(
        make_orders_df(spark, *records), date(2024, 6, 1)
    )
    assert rows(needs) == [("Cy", 0), ("Bo", 1), ("Ada", 2)]


def test_rolling_windows_span_rows_or_calendar_months(spark):
    orders = make_orders_df(
        spark, *[order(order_date=f"01.{month}.24") for month in ("01", "02", "06")]
    )
    columns = ["year_month", "rolling_3_months_sales"]
    calendar_sales = rows(performance.compute_rolling_calendar_sales(orders), *columns)
    assert sorted(calendar_sales) == [("2024-01", 1), ("2024-02", 2), ("2024-06", 1)]
    top_performers = rows(performance.top_rolling_performers(orders, count=2), *columns)
    assert top_performers == [("2024-06", 3), ("2024-02", 2)]


def test_outlier_thresholds_are_exclusive(spark):
    amounts = [9, 10, 90, 110, 1000, 1001]
    invoices = make_invoices_df(
        spark, *[invoice(grossvalue=str(amount)) for amount in amounts]
    )
    outliers = rows(billing.invoice_outliers(invoices), "gross_cents", "median_cents")
    assert sorted(outliers) == [(9, 100), (1001, 100)]


def test_as_of_join_uses_order_state_at_invoice_time(spark):
    orders = make_orders_df(
        spark,
        order(received_at=timestamp_at(1)),
        order(received_at=timestamp_at(5), salesowners="Cy"),
    )
    history = [
        update(1, changed_at=timestamp_at(3), salesowners="Bo"),
        update(2, changed_at=timestamp_at(7), cancelled=True),
    ]
    invoices = make_invoices_df(
        spark, *[invoice(received_at=timestamp_at(day)) for day in (0, 1, 3, 6, 7)]
    )
    result = changes.invoice_owners_as_of(
        orders, invoices, make_raw_df(spark, "order_updates", history)
    )
    assert rows(result.orderBy("received_at"), "order_state", "salesowners") == [
        ("unknown", None),
        ("original", "Ada"),
        ("updated", "Bo"),
        ("updated", "Bo"),
        ("cancelled", None),
    ]


def test_co_selling_pairs_are_emitted_once_across_blocks(spark):
    names = [f"owner {i:02d}" for i in range(11)]
    orders = make_orders_df(
        spark, *[order(salesowners=f"{name}, {names[0]}") for name in names]
    )
    expected = [(a, b, 1, 1.0) for a, b in itertools.combinations(names, 2)]
    assert_same_rows(network.find_co_selling_pairs(orders, block_size=3), expected)


def test_typo_pairs_match_brute_force_comparison(spark):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    letters = "aé\U00020000"
    keys = [
        "".join(chars)
        for size in range(1, 5)
        for chars in itertools.product(letters, repeat=size)
    ]
    keys += [f"{'ab' * 40}{key}{'ba' * 300}" for key in keys[:12]]
    keys += [
        "q" * size + suffix
        for size in range(509, 515)
        for suffix in ("", "r", "rs" * 300)
    ]
    expected = [
        pair
        for pair in itertools.combinations(sorted(keys), 2)
        if is_one_edit_apart(*sorted(pair, key=len))
    ]
    orders = make_orders_df(spark, *[order(company_name=key) for key in keys])
    assert_same_rows(
        rows(typos.find_similar_company_names(orders), "key_a", "key_b"), expected
    )
