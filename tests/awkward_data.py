"""Small edge-case tables with many ties, duplicates, boundary values and malformed values.

All data is synthetic, and the malformed JSON and CSV is intentional. Fields are sampled from
short lists, so rows collide on every combination of keys.
"""

import json
import random
from datetime import datetime, timedelta

from cratebook.schemas import INVOICE_FIELDS, ORDER_FIELDS, ORDER_FILE_HEADER
from tests.records import make_contact_json, make_delivery, make_invoice_document

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
APPLE = "\N{RED APPLE}"

ORDER_IDS = [None, "", "O1", "o1 ", *[f"o{i}" for i in range(120)]]
COMPANY_IDS = [None, "", "C1", "é", APPLE, WIDE_A, *[f"c{i}" for i in range(16)]]
CRATE_TYPES = [
    None,
    "",
    "plastic",
    "Plastic ",
    "Straw",
    *["Plastic", "Wood", "Metal"] * 4,
]
BAD_DATES = [
    None,
    "",
    "31.02.22",
    "29.02.23",
    "1.2.22",
    "01.02.2022",
    " 01.02.22",
    "tbc",
]
DATES = [
    *[
        "01.01.00",
        "29.02.24",
        "31.12.23",
        "01.01.24",
        "29.06.24",
        "30.06.24",
        "01.07.24",
    ],
    *[
        "31.12.24",
        "01.01.25",
        "31.03.25",
        "01.04.25",
        "30.05.25",
        "31.05.25",
        "30.06.25",
    ],
    *["01.07.25", "01.01.95", "31.12.99"],
]
NAMES = [
    *[
        None,
        "",
        "-",
        " padded ",
        'say "hi"; ok',
        "back\\slash",
        '"',
        '""',
        "\\N",
        "null",
        "#1",
    ],
    *[
        "Quince Co",
        "QUINCE c.o.",
        "Quinse Co",
        "Quinc Co",
        "Quincee Co",
        "Uqince Co",
        "a",
        "b",
    ],
    *[
        "ab",
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "果物屋",
        "果物店",
        "\U00020000x",
        APPLE,
    ],
    *[
        "\U00020001x",
        "Baldanfur Wholesale Co",
        "x" * 1200,
        "x" * 600 + "y" + "x" * 599,
        "x" * 1199,
    ],
]
MULTILINE_NAMES = ["two\nlines", "two\r\nlines", "return\r", "\n"]
OWNER_LISTS = [
    *[
        None,
        "",
        " ",
        ",",
        ", ",
        "Ada",
        "ada",
        "Ada, Bo",
        "Bo, Ada",
        "Ada,Bo",
        "Ada , Bo",
        " Ada",
    ],
    *[
        "Ada, Bo, Ada",
        "Ada, , Bo",
        ", Cy",
        "Cy, ",
        "Ada,  Bo, Bo",
        "Bo, Cy, Di, Ed",
        "b, C, a, B",
    ],
    *[
        "Åsa, Zed",
        "Ada\N{NO-BREAK SPACE}, \tBo",
        f"{WIDE_A}, {APPLE}",
        "Di, Ed",
        "Ed, Di, Cy",
    ],
]
CONTACTS = [
    *[
        None,
        "",
        '"',
        "[]",
        "[{}]",
        "{}",
        "[",
        "]",
        "n/a",
        "[1]",
        "[null]",
        "[[]]",
        '["x"]',
        "null",
    ],
    make_contact_json(("Ana", "Ruiz", "Lugo", "027")),
    make_contact_json(("Ana", "Ruiz", "Lugo")),
    make_contact_json(("Ana", "Ruiz", "Vigo", 362), ("Ben", "Öz"), ("Ana", "Ruiz")),
    make_contact_json(("Ben", None, None, 77)),
    make_contact_json(("Ben", "Öz", "a;b", None))[:-1],
    make_contact_json(("Cem", "Ay", "Bursa"))[1:-1],
    make_contact_json(("Cem", "Ay", "Bursa"))[:-9],
    make_contact_json(("Cem", "Ay")) + " ",
    " " + make_contact_json(("Cem", "Ay")),
    make_contact_json(("Cem", "Ay")) * 2,
    make_contact_json(("Cem", "Ay"))[:-1] + ", null]",
    make_contact_json(("Cem", "Ay"))[:-1] + ", 3]",
    make_contact_json(("Cem", "Ay"))[:-1] + ",]",
    make_contact_json(("Cem", "Ay")) + "}",
    make_contact_json(("Cem", "Ay")) + ',"tags":[1]',
    make_contact_json(("Cem", "Ay")).replace('"', "'"),
    make_contact_json(("", "", "", "")),
    '"' + make_contact_json(("", "Ay", "", "")).replace('"', '""') + '"',
    '[{"city": NaN}]',
    '[{"City": "Lugo", "extra": {"deep": [1]}}]',
]
GROSS_VALUES = [
    *[
        None,
        "",
        " ",
        "x",
        "7.5",
        "1,200",
        "1e3",
        "\t5",
        "5\n",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "+",
    ],
    *[
        "0",
        "-0",
        "1",
        "007",
        "+1675",
        " 1675 ",
        "-1675",
        "25",
        "999999",
        "1000000",
        "3000000000",
    ],
    *[
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "0" * 30 + "5",
        *["1000", "10000", "10001"] * 6,
    ],
]
VAT_RATES = [
    None,
    "",
    "19%",
    "7.5",
    "-1",
    "100",
    "101",
    " 19",
    "019",
    str(2**31),
    *["0", "19"] * 8,
]
BROKEN_DOCUMENTS = [
    *[
        "",
        " ",
        "busy",
        "null",
        "5",
        "[]",
        "{}",
        '{"data": null}',
        '{"data": 5}',
        '{"data": []}',
    ],
    *[
        '{"data": {}}',
        '{"data": {"invoices": null}}',
        '{"data": {"invoices": {"id": "i1"}}}',
    ],
    *[
        '{"data": {"invoices": [null]}}',
        '{"data": {"invoices": [{"id": "i1"}, 5]}}',
        make_invoice_document(),
    ],
    *[
        '{"data": {"invoices": [{}]}}',
        '{"Data": {"invoices": []}}',
        '{"data": {"invoices": ""}}',
    ],
    make_invoice_document(
        ("i1", "o1", "c1", "100", "0"), ("i2", "o2", "c1", "100", "0")
    )[:-30],
    make_invoice_document(("i1", "o1", "c1", "100", "0")) + " trailing",
    make_invoice_document(("i1", "o1", "c1", "100", "0")) + ',"meta":{"page":1}',
    make_invoice_document(("i1", "o1", "c1", "100", "0")) * 2,
    f"[{make_invoice_document(('i1', 'o1', 'c1', '100', '0'))}]",
]
# The intervals between these fall exactly on, or one microsecond off, the time-based thresholds.
TIMESTAMPS = [
    start + timedelta(days=days, microseconds=offset_us)
    for start in (datetime(2023, 12, 25), datetime(2025, 6, 1))
    for days in (0, 7, 14, 30, 37, 60)
    for offset_us in (-1, 0, 0, 1)
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def make_order(names: list) -> dict:
        company_id = choice(COMPANY_IDS)
        company_names = names[2 * COMPANY_IDS.index(company_id) % len(names) :][
            : choice([2] * 15 + [3])
        ]
        values = [
            ORDER_IDS,
            BAD_DATES + DATES * 2,
            [company_id],
            company_names,
            CRATE_TYPES,
            CONTACTS,
        ]
        return dict(zip(ORDER_FIELDS, map(choice, [*values, OWNER_LISTS])))

    def make_invoice() -> tuple:
        invoice_ids = [None, "", *[f"i{i}" for i in range(150)]]
        order_ids = [*ORDER_IDS[:70], *ORDER_IDS[:6] * 9, "nowhere"]
        return tuple(
            map(
                choice,
                [invoice_ids, order_ids, COMPANY_IDS[:9], GROSS_VALUES, VAT_RATES],
            )
        )

    def with_received_at(record: dict) -> dict:
        return record | {"received_at": choice(TIMESTAMPS)}

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + [choice(records) for _ in range(len(records) // 10)]

    def make_csv_line() -> str:
        fields = [_format_csv_field(value) for value in make_order(NAMES).values()]
        malformed_lines = ["", "  ", ";", ";".join(fields[:3]), ";".join(fields * 2)]
        return choice([";".join(fields)] * 9 + malformed_lines)

    def make_order_csv() -> str:
        header = choice(["", "\N{BYTE ORDER MARK}"]) + choice([str, str.upper])(
            ORDER_FILE_HEADER
        )
        eol = choice(["\n", "\r\n"])
        return eol.join(
            [header, *[make_csv_line() for _ in range(choice([0, 1, 30]))]]
        ) + choice([eol, ""])

    def make_invoice_json() -> str:
        entries = [make_invoice() for _ in range(choice([1, 20]))]
        text = make_invoice_document(*entries, ("i1", "o1", "c1", 500, 19), ("i2",))
        return choice([text, json.dumps(json.loads(text) | {"page": 1}) + "\n"])

    def make_deliveries(texts: list[str]) -> list[dict]:
        return [
            with_received_at(
                make_delivery(
                    choice(["a", "B", "é", "a b", "a+b", "a%20b"]) + str(i), text
                )
            )
            for i, text in enumerate([*texts, *texts[:5], *texts[:2]])
        ]

    order_states = [make_order(NAMES) for _ in range(3)]
    updates = [
        choice(order_states)
        | {"update_id": update_id, "order_id": choice([*ORDER_IDS[:40], "nowhere"])}
        | {"cancelled": choice([True, False, False]), "changed_at": choice(TIMESTAMPS)}
        for update_id in range(250)
    ]
    orders = [with_received_at(make_order(NAMES + MULTILINE_NAMES)) for _ in range(600)]
    invoices = [
        with_received_at(dict(zip(INVOICE_FIELDS, make_invoice()))) for _ in range(700)
    ]
    return {
        "crate_orders": with_duplicates(orders),
        "crate_invoices": with_duplicates(invoices),
        "order_updates": with_duplicates(updates),
        "order_exports": make_deliveries(
            [*[make_order_csv() for _ in range(20)], "", "\n", "\no7\no8"]
        ),
        "invoice_documents": make_deliveries(
            [make_invoice_json() for _ in range(15)] + BROKEN_DOCUMENTS
        ),
    }


def make_skewed_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return edge-case tables where one order ID and one company each have a third of the rows."""
    tables = make_edge_case_tables(seed)
    rng = random.Random(seed)
    for table_name, order_key, company_key in [
        ("crate_orders", "order_id", "company_id"),
        ("crate_invoices", "orderid", "companyid"),
        ("order_updates", "order_id", "company_id"),
    ]:
        for record in tables[table_name]:
            bucket = rng.randrange(12)
            if bucket < 4:
                record[order_key] = "o1"
            if 0 < bucket < 5:
                record[company_key] = "c1"
    return tables


def _format_csv_field(value: str | None) -> str:
    if value is None:
        return ""
    needs_quotes = value == "" or '"' in value or ";" in value
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value
