"""Tests that compare queries on small synthetic datasets with hand-calculated results.

By default, an invoice has a net value of 100 euros, so the first three owners of its order earn
commissions of 6.00, 2.50 and 0.95.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cratebook.plans.catalog import get_named_queries
from cratebook.schemas import ORDER_FILE_HEADER
from tests.comparison import assert_same_rows, rows
from tests.records import (
    append_parquet_files,
    timestamp_at,
    make_contact_json,
    make_delivery,
    invoice,
    order,
    update,
)

LAST_MOMENT = datetime(2025, 6, 30, 23, 59, 59, 999_999)
TOO_LATE = datetime(2025, 7, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, orders=(), invoices=(), updates=(), files=(), **options):
        table_names = [
            "crate_orders",
            "crate_invoices",
            "order_updates",
            "order_exports",
        ]
        tables = dict(zip(table_names, map(list, [orders, invoices, updates, files])))
        return get_named_queries()[query_name](
            spark, append_parquet_files(tmp_path, tables), **options
        )

    return run_query


def make_orders_on_dates(company_id, *order_dates, **fields):
    return [
        order(company_id=company_id, order_date=order_date, **fields)
        for order_date in order_dates
    ]


def test_commission_adjustments(run):
    orders = [
        order("moved", salesowners="Ada, Bo"),
        order("gone", salesowners="Cy"),
        order("same"),
    ]
    invoices = [invoice(order_id) for order_id in ("moved", "gone", "same", "new")]
    updates = [
        update(1, "moved", salesowners="Nobody"),
        update(2, "moved", salesowners="Bo, Di, Ada"),
        update(3, "gone", cancelled=True, changed_at=timestamp_at(2)),
        update(4, "gone", salesowners="Nobody", changed_at=timestamp_at(1)),
        update(5, "new", salesowners="Ed"),
        update(6, None, cancelled=True),
    ]
    assert_same_rows(
        run("commission_adjustments", orders, invoices, updates),
        [
            ("Ada", 12.0, 6.95, -5.05),
            ("Bo", 2.5, 6.0, 3.5),
            ("Cy", 6.0, 0.0, -6.0),
            ("Di", 0.0, 2.5, 2.5),
            ("Ed", 0.0, 6.0, 6.0),
        ],
    )


def test_monthly_statements_round_each_amount_once(run):
    # A 25-cent invoice earns a commission of 1.5 cents.
    invoice_specs = [
        ("25", -1),
        ("25", 0),
        ("25", 31),
        ("x", 31),
        ("-25", 60),
        ("x", 91),
    ]
    invoices = [
        invoice(grossvalue=cents, received_at=timestamp_at(day))
        for cents, day in invoice_specs
    ]
    assert_same_rows(
        run("monthly_commission_statements", [order()], invoices),
        [
            ("Ada", "2023-12", 1, 0.02, 0.02),
            ("Ada", "2024-01", 1, 0.02, 0.02),
            ("Ada", "2024-02", 2, 0.02, 0.03),
            ("Ada", "2024-03", 1, -0.02, 0.02),
            ("Ada", "2024-04", 1, 0.0, 0.02),
        ],
    )


OWNER_VARIANT_ORDERS = [
    order(salesowners=owners)
    for owners in ("José Gil,bo", "José Gil", "Bo , ,JOSE  GIL", None)
]


def test_owner_name_variants(run):
    jose_variants = [("José Gil", 2, "José Gil"), ("JOSE  GIL", 1, "José Gil")]
    assert_same_rows(
        run("owner_spellings", OWNER_VARIANT_ORDERS),
        [*jose_variants, ("Bo", 1, "Bo"), ("bo", 1, "Bo")],
    )


def test_commissions_per_person(run):
    payout_df = run("commissions_per_person", OWNER_VARIANT_ORDERS, [invoice()])
    assert rows(payout_df) == [("José Gil", 12.95), ("Bo", 8.5)]


def test_close_billing_period(spark, run, tmp_path):
    orders = [
        order(salesowners="Old"),
        order(salesowners="Ada, Bo", received_at=timestamp_at(1)),
    ]
    orders.append(order("o2"))
    updates = [
        update(1, "o2", cancelled=True),
        update(2, cancelled=True, changed_at=TOO_LATE),
    ]
    updates.append(update(3, "o3", salesowners="Bo"))
    invoices = [
        *[invoice(grossvalue=cents) for cents in ("10000", "9000", "9000")],
        invoice(grossvalue="1", received_at=TOO_LATE),
        invoice("o2", "x", id="i2"),
        invoice("o3", "25", id="i3", received_at=LAST_MOMENT),
        *[
            invoice(id=""),
            invoice(id=""),
            invoice(id="i4", companyid="c2"),
            invoice("o9", id="i5"),
        ],
    ]
    assert_same_rows(
        run(
            "close_billing_period", orders, invoices, updates, output_dir=str(tmp_path)
        ),
        [
            ("2024-01", "booked", 1, 90.0, 7.65),
            ("2024-01", "superseded", 2, 190.0, 0.0),
            ("2024-01", "cancelled", 1, 0.0, 0.0),
            ("2024-01", "rejected", 4, 400.0, 0.0),
            ("2025-06", "booked", 1, 0.25, 0.015),
        ],
    )
    expected_payout = [("Ada", Decimal("5.40")), ("Bo", Decimal("2.27"))]
    assert rows(spark.read.parquet(f"{tmp_path}/booked_payout")) == expected_payout
    reasons = [
        reason
        for (reason,) in rows(spark.read.parquet(f"{tmp_path}/ledger"), "reasons")
        if reason
    ]
    assert sorted(reasons) == [
        "company_mismatch",
        "missing_id",
        "missing_id",
        "unknown_order",
    ]


def test_owner_scorecard(run):
    orders = [order(salesowners="Ada, Bo")] * 2 + [order(None, salesowners="Nobody")]
    orders += [order(salesowners=" ,Bo", crate_type="Wood", company_id="c2")]
    orders += [
        order("o2", salesowners="Cy, Ada, Ada", crate_type="plastic", company_id=None)
    ]
    assert_same_rows(
        run("owner_scorecard", orders, [invoice(), invoice(), invoice("o2", "x")]),
        [
            ("Ada", 2, 1, 1, 1, 200.0),
            ("Bo", 1, 1, 1, 2, 200.0),
            ("Cy", 1, 1, 0, 0, 0.0),
        ],
    )


def test_top_companies_per_owner(run):
    cents_by_company = {
        "a": "100",
        "B": "100",
        "c": "900",
        "d": "50",
        "e": "x",
        None: "9999",
    }
    orders = [
        order(f"o{company}", company_id=company) for company in [*cents_by_company, "a"]
    ]
    orders += [
        order("credit", salesowners="Bo"),
        order("oe", company_id="e", salesowners="Bo"),
    ]
    invoices = [
        invoice(f"o{company}", cents) for company, cents in cents_by_company.items()
    ]
    assert_same_rows(
        run("top_companies_per_owner", orders, [*invoices, invoice("credit", "-300")]),
        [
            ("Ada", 1, "c", 9.0),
            ("Ada", 2, "B", 1.0),
            ("Ada", 3, "a", 1.0),
            ("Bo", 1, "c1", -3.0),
        ],
    )


def test_monthly_top_performers(run):
    orders = make_orders_on_dates("c1", "30.11.23", salesowners="a, B, C, D, E, F, F")
    orders += make_orders_on_dates("c1", "01.01.24", "tbc", salesowners="a")
    orders += [
        order(None, salesowners="Nobody"),
        order(crate_type="Wood", salesowners="Nobody"),
    ]
    rankings = {"2023-11": "F2 B1 C1 D1 E1", "2023-12": "F2 B1 C1 D1 E1"}
    rankings |= {"2024-01": "F2 a2 B1 C1 D1", "2024-02": "a1", "2024-03": "a1"}
    expected = [
        (month, rank, owner, int(sales))
        for month, ranking in rankings.items()
        for rank, (owner, sales) in enumerate(ranking.split(), start=1)
    ]
    assert_same_rows(run("monthly_top_performers", orders), expected)


def test_order_fact_table(run):
    contact = make_contact_json(("Ana", "Ruiz", "Lugo"))
    orders = [
        order(order_date="31.12.24", company_id="older"),
        order(
            order_date="01.12.24", company_id="lower text", received_at=timestamp_at(1)
        ),
        order(
            order_date="02.01.24",
            salesowners=" , Bo",
            contact_data=contact,
            received_at=timestamp_at(1),
        ),
        order("o2", order_date="31.02.24", salesowners=None),
        order(None),
    ]
    assert_same_rows(
        run("order_fact_table", orders, [invoice(vat="19"), invoice(vat=None)]),
        [
            (
                "o1",
                date(2024, 1, 2),
                "c1",
                "Plastic",
                "Bo",
                "Ana Ruiz",
                "Lugo, UNK00",
                2,
                81.0,
            ),
            ("o2", None, "c1", "Plastic", None, "John Doe", "Unknown, UNK00", 0, None),
        ],
    )


def test_order_version_history(run):
    updates = [
        update(9),
        update(9),
        update(1, changed_at=timestamp_at(1)),
        update(5, None),
    ]
    updates += [
        update(3, cancelled=True, changed_at=timestamp_at(2)),
        update(4, changed_at=timestamp_at(2)),
    ]
    history_df = run("order_version_history", updates=updates)
    assert_same_rows(
        rows(
            history_df, "version_no", "update_id", "cancelled", "valid_from", "valid_to"
        ),
        [
            (1, 9, False, timestamp_at(0), timestamp_at(2)),
            (2, 3, True, timestamp_at(2), timestamp_at(2)),
            (3, 4, False, timestamp_at(2), None),
        ],
    )


def test_contact_directory(run):
    def make_order_with_contacts(order_id, day, *contacts, **fields):
        return order(
            order_id,
            contact_data=make_contact_json(*contacts),
            received_at=timestamp_at(day),
            **fields,
        )

    orders = [
        make_order_with_contacts(
            "o1",
            0,
            ("Ana", "Ruiz", "Zamora", "9"),
            ("Ben", "Öz", None, 7),
            ("No", None),
        ),
        make_order_with_contacts(
            "o1", 1, ("Ana", "Ruiz", "Lugo", "5"), ("Ana", "Ruiz", "Vigo")
        ),
        make_order_with_contacts("o2", 2, ("Ana", "Ruiz", None, "1")),
        make_order_with_contacts(
            None, 0, ("Ana", "Ruiz", "Lugo", 27.50), company_id="c2"
        ),
        make_order_with_contacts("o3", 0, ("Ana", "Ruiz"), company_id=None),
    ]
    assert_same_rows(
        run("contact_directory", orders),
        [
            ("c1", "Ana", "Ruiz", 2, "Vigo", None),
            ("c1", "Ben", "Öz", 1, None, None),
            ("c2", "Ana", "Ruiz", 0, "Lugo", "27.5"),
        ],
    )


def test_company_dimension(run):
    orders = make_orders_on_dates("c1", "01.01.95", "02.03.21", company_name="acme")
    orders += [order("o2", company_name="Acme")] * 2 + [
        order(None, company_name="")
    ] * 3
    orders += [order(None, company_id="", company_name=None, order_date="x")]
    orders += [order(company_id=None)]
    assert_same_rows(
        run("company_dimension", orders),
        [
            ("c1", "Acme", 2, 2, date(2021, 3, 2), date(2095, 1, 1)),
            ("", None, 0, 0, None, None),
        ],
    )


def test_cohort_retention(run):
    orders = make_orders_on_dates(
        "a", "31.12.23", "01.01.24", "02.01.24", "01.03.24"
    ) + make_orders_on_dates("b", "01.12.23")
    orders += (
        make_orders_on_dates("c", "x", "05.01.24")
        + make_orders_on_dates(None, "01.12.23")
        + make_orders_on_dates("d", None)
    )
    assert_same_rows(
        run("company_cohort_retention", orders),
        [
            ("2023-12", 0, 2, 2, 1.0),
            ("2023-12", 1, 1, 2, 0.5),
            ("2023-12", 3, 1, 2, 0.5),
            ("2024-01", 0, 1, 1, 1.0),
        ],
    )


def test_revenue_concentration(run):
    invoice_specs = [
        ("a", "200"),
        ("B", "200"),
        ("c", "300"),
        ("c", "300"),
        ("c", "x"),
        (None, "900"),
    ]
    invoice_specs += [("zero", "100"), ("zero", "-100"), ("owed", "-100")]
    invoices = [
        invoice(grossvalue=cents, companyid=company) for company, cents in invoice_specs
    ]
    assert_same_rows(
        run("company_revenue_concentration", invoices=invoices),
        [("c", 6.0, 1, 0.6, 0.6), ("B", 2.0, 2, 0.2, 0.8), ("a", 2.0, 3, 0.2, 1.0)],
    )


def test_reorder_intervals(run):
    orders = make_orders_on_dates(
        "on the line", "20.06.25", "22.06.25", "22.06.25", "25.06.25", "01.07.25"
    )
    orders += make_orders_on_dates(
        "overdue", "01.06.25", "02.06.25", "04.06.25", "25.06.25"
    )
    orders += make_orders_on_dates(
        "once", "01.01.25", "01.01.25", "x"
    ) + make_orders_on_dates(None, "01.01.25", "02.01.25")
    assert_same_rows(
        run("reorder_intervals", orders),
        [("on the line", 3, 2.5, 3, 5, False), ("overdue", 4, 2.0, 21, 5, True)],
    )


def test_lead_owner_handovers(run):
    order_specs = [
        ("01", "Cy"),
        ("01", "Cy, Ada"),
        ("01", "Ada"),
        ("02", " , Cy"),
        ("03", " , "),
    ]
    order_specs += [("06", "ada"), ("06", "Bo"), ("07", "ada")]
    orders = [
        order(order_date=f"01.{month}.24", salesowners=owners)
        for month, owners in order_specs
    ]
    assert_same_rows(
        run(
            "lead_owner_handovers",
            orders
            + make_orders_on_dates(None, "01.04.24")
            + make_orders_on_dates("c2", "01.08.24"),
        ),
        [
            ("c1", "2024-06", "2024-02", "Cy", "Bo"),
            ("c1", "2024-07", "2024-06", "Bo", "ada"),
        ],
    )


def test_plastic_conversion(run):
    companies = ("late", "at once", "never", "lone")
    orders = [order(company_id=company, crate_type="Wood") for company in companies]
    orders += make_orders_on_dates(
        "late", "01.03.24", salesowners="ada"
    ) + make_orders_on_dates("late", "02.03.24")
    orders += make_orders_on_dates(
        "late", "01.03.24", salesowners="Bo, Ada"
    ) + make_orders_on_dates("at once", "01.01.24")
    orders += make_orders_on_dates(
        "never", "01.01.20", "01.05.24", crate_type="plastic"
    )
    orders += make_orders_on_dates("lone", "02.01.24", salesowners=None)
    assert_same_rows(
        run("plastic_conversion", orders),
        [
            ("late", date(2024, 1, 1), date(2024, 3, 1), 60, "Bo"),
            ("lone", date(2024, 1, 1), date(2024, 1, 2), 1, None),
            ("never", date(2024, 1, 1), None, None, None),
        ],
    )


def test_uninvoiced_order_aging(run):
    # These dates give order ages of -1, 0, 30, 31, 90, 91, 365 and 366 days.
    order_dates = "01.07.25 30.06.25 31.05.25 30.05.25 01.04.25 31.03.25 30.06.24 29.06.24".split()
    orders = [order(day, order_date=day) for day in order_dates] + [
        order("billed"),
        order(None),
    ]
    orders += [
        order("29.06.24", company_id="c2"),
        order("unseen", received_at=TOO_LATE),
    ]
    orders += [order("vague", order_date="x", company_id=None, received_at=LAST_MOMENT)]
    invoices = [invoice("billed", "x", received_at=LAST_MOMENT)]
    invoices += [invoice("vague", received_at=TOO_LATE)]
    bucket_counts = {"future": 1, "0-30": 2, "31-90": 2, "91-365": 2, "over_365": 1}
    assert_same_rows(
        run("uninvoiced_order_aging", orders, invoices),
        [(None, "undated", 1), *[("c1", *item) for item in bucket_counts.items()]],
    )


def test_invoicing_delay(run):
    orders = [order(order_id) for order_id in "abcde"] + [
        order(order_id, received_at=timestamp_at(40)) for order_id in "af"
    ]
    delays = [("a", -2), ("b", 1), ("b", 50), ("c", 4), ("d", 14), ("unknown", 0)]
    invoices = [
        invoice(order_id, received_at=timestamp_at(days)) for order_id, days in delays
    ]
    assert_same_rows(
        run("invoicing_delay", orders, invoices),
        [("2024-01", 5, 4, 2.5, 11.0), ("2024-02", 1, 0, None, None)],
    )


def test_duplicate_invoices(run):
    invoice_specs = [("i1", "19"), ("I2", "019"), ("i3", " 19"), ("i3", "19")]
    invoice_specs += [(None, "19"), ("i4", "7")]
    invoices = [
        invoice(id=invoice_id, vat=vat, companyid=None)
        for invoice_id, vat in invoice_specs
    ]
    invoices += [
        invoice(),
        invoice(),
        *[invoice(None, id=invoice_id) for invoice_id in "ab"],
    ]
    invoices += [invoice("o2", "x", id=invoice_id) for invoice_id in "ab"]
    duplicates_df = run("duplicate_invoices", invoices=invoices)
    assert rows(duplicates_df) == [("o1", None, 10000, 19, 3, "I2", 162.0)]


def test_crate_share_trend(run):
    orders = make_orders_on_dates(
        "c1", "31.01.23", crate_type="Wood"
    ) + make_orders_on_dates("c1", *["01.01.24"] * 3, "x")
    orders += [
        order(crate_type="Metal"),
        order(None),
        order(order_date="01.02.24", crate_type=""),
    ]
    assert_same_rows(
        run("crate_share_trend", orders),
        [
            ("2023-01", "Plastic", 0, 0.0, None, None),
            ("2023-01", "Wood", 1, 1.0, None, None),
            ("2023-01", "Metal", 0, 0.0, None, None),
            ("2024-01", "Plastic", 3, 0.75, 0, 0.0),
            ("2024-01", "Wood", 0, 0.0, 1, 1.0),
            ("2024-01", "Metal", 1, 0.25, 0, 0.0),
        ],
    )


def test_crate_demand_by_city(run):
    lugo_json = make_contact_json(("A", "B", "Lugo"), ("C", "D", "Vigo"))
    orders = [
        order(None, company_id=company, contact_data=lugo_json)
        for company in ("c1", "c1", "c2", None)
    ]
    orders += [
        order(contact_data=payload, crate_type=None)
        for payload in (None, "[{}]", lugo_json[:-9])
    ]
    orders += [order(contact_data='"{""city"": """"}"')]
    assert_same_rows(
        run("crate_demand_by_city", orders),
        [("Lugo", "Plastic", 4, 2), ("Unknown", None, 3, 1), ("", "Plastic", 1, 1)],
    )


def test_order_quality_report(run):
    orders = [
        order(None, order_date="1.1.24", crate_type=None),
        order(
            "",
            order_date="02.01.24",
            received_at=timestamp_at(hours=23),
            salesowners=" , ",
        ),
        order("", received_at=timestamp_at(30, hours=23), contact_data="[1]"),
        order("o1", received_at=timestamp_at(31), crate_type="Plastic "),
        order("o1", contact_data="{}"),
    ]
    failure_counts = {
        "missing_order_id": 3,
        "repeated_order_id": 2,
        "unknown_crate_type": 2,
    }
    failure_counts |= dict.fromkeys(["bad_date", "future_date", "late_arrival"], 1)
    failure_counts |= {"unreadable_contacts": 1, "no_owner": 1}
    assert_same_rows(
        run("order_quality_report", orders),
        [(*item, 5) for item in failure_counts.items()],
    )


def test_audit_order_files(run):
    ragged_csv = (
        f'\N{BYTE ORDER MARK}{ORDER_FILE_HEADER}\r\n;;;;;;\r\n  \r\n";;";;;;\r\n;;;;;;;'
    )
    files = [
        make_delivery("b", ragged_csv),
        make_delivery("c", ragged_csv),
        make_delivery("a", ragged_csv, timestamp_at(1)),
    ]
    files += [
        make_delivery("empty", ""),
        make_delivery("loud", ORDER_FILE_HEADER.upper()),
    ]
    assert_same_rows(
        run("audit_order_exports", files=files),
        [
            ("a", True, 3, 1, 1, "b"),
            ("b", True, 3, 1, 1, None),
            ("c", True, 3, 1, 1, "b"),
            ("empty", False, 0, 0, 0, None),
            ("loud", False, 0, 0, 0, None),
        ],
    )
