"""Test column expressions on individual values. The malformed inputs are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, concat_ws, lit

from cratebook.functions import contacts, dates, money, names
from cratebook.functions.strict_json import is_json_object, parse_json
from cratebook.schemas import CONTACT_FIELDS
from tests.records import frame
from tests.settings import configured

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, texts):
    df = frame(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


@pytest.fixture(
    params=[("true", "EXCEPTION"), ("false", "LEGACY")], ids=["strict", "legacy"]
)
def any_mode(spark, request):
    conf_keys = ["spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy"]
    with configured(spark, dict(zip(conf_keys, request.param))):
        yield spark


def test_parse_order_date_requires_valid_date_in_exact_format(any_mode):
    valid = {
        "29.02.24": date(2024, 2, 29),
        "01.01.95": date(2095, 1, 1),
        "01.01.00": date(2000, 1, 1),
    }
    invalid = [
        None,
        "",
        "31.02.22",
        "29.02.23",
        "1.2.22",
        "01.02.2022",
        " 01.02.22",
        "01.02.22\n",
        "x",
    ]
    assert_maps(any_mode, dates.parse_order_date, valid | dict.fromkeys(invalid))


def test_month_index_is_continuous_across_years(spark):
    def get_next_month(text):
        return dates.month_label(dates.month_index(dates.parse_order_date(text)) + 1)

    assert_maps(
        spark,
        get_next_month,
        {"30.11.23": "2023-12", "31.12.23": "2024-01", None: None},
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(any_mode):
    valid = {
        "007": 7,
        " +5 ": 5,
        "-0": 0,
        "3000000000": 3_000_000_000,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        "7.5",
        "1,200",
        "19%",
        "1e3",
        "\t5",
        "5\n",
        "+ 5",
        "5L",
        str(2**63),
    ]
    assert_maps(
        any_mode,
        lambda col: money.parse_integer(col, "bigint"),
        valid | dict.fromkeys(invalid),
    )
    assert_maps(
        any_mode,
        lambda col: money.parse_integer(col, "int"),
        {str(2**31): None, "19": 19},
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1))
    )
)
def test_commission_is_exact_over_full_input_range(spark, amounts):
    amounts = [*amounts, (-(2**63), -(2**31)), (2**63 - 1, 2**31 - 1)]
    net = money.net_value(F.col("gross"), F.col("vat"))
    commission_df = frame(spark, amounts, "gross bigint, vat int").select(
        money.commission(net, lit(3))
    )
    assert [Fraction(row[0]) for row in commission_df.collect()] == [
        Fraction(gross * (100 - vat) * 95, 10**8) for gross, vat in amounts
    ]


@pytest.mark.parametrize("rates", [[], ["1"], ["-0.01"], ["0.00005"]])
def test_commission_rejects_invalid_rates(spark, rates):
    with pytest.raises(ValueError, match="basis points"):
        money.commission(F.col("net"), F.col("rank"), [Decimal(rate) for rate in rates])


def test_repair_contact_text_unquotes_and_adds_brackets(spark):
    cases = {
        None: "[]",
        "": "[]",
        '"""': "[]",
        "[": "[]",
        "]": "[]",
        "{}": "[{}]",
        '"{""a"": """"}"': '[{"a": ""}]',
        'a"""b': '[a""b]',
        " [] ": "[ [] ]",
    }
    assert_maps(spark, contacts.repair_contact_text, cases)


def test_parse_contact_list_returns_null_if_any_part_is_malformed(any_mode):
    valid = {None: 0, "[]": 0, "{}": 1, "[{}, {}": 2}
    invalid = ["n/a", "[1]", "[null]", "[{}, 1]", "[{},]", "[{'city': 1}]"]
    with_trailing_content = [
        "[{}] ",
        "[{}][{}]",
        "[{}]}",
        '[{}],"tags":[1]',
        '[{}],"value":[{}]',
    ]
    cases = valid | dict.fromkeys(invalid + with_trailing_content)
    assert_maps(
        any_mode, lambda col: array_size(contacts.parse_contact_list(col)), cases
    )


@few_examples
@given(
    st.lists(
        st.lists(st.dictionaries(st.sampled_from(CONTACT_FIELDS), st.text())),
        min_size=5,
    )
)
def test_contact_lists_round_trip_through_csv_quoting(spark, contact_lists):
    quoted = [
        '"' + json.dumps(entries).replace('"', '""') + '"' for entries in contact_lists
    ]
    assert apply(spark, contacts.parse_contact_list, quoted) == [
        [tuple(map(contact.get, CONTACT_FIELDS)) for contact in entries]
        for entries in contact_lists
    ]


def test_missing_contact_details_default_to_placeholders(any_mode):
    def format_contact(text):
        contact = contacts.first_contact(
            contacts.parse_contact_list(text, unquote=False)
        )
        return concat_ws(" / ", contacts.full_name(contact), contacts.address(contact))

    cases = {
        None: "John Doe / Unknown, UNK00",
        "not json": "John Doe / Unknown, UNK00",
        '{"contact_name": "Ana", "cp": 77}': "John Doe / Unknown, 77",
        '{"contact_name": "", "contact_surname": "Ay", "city": ""}': " Ay / , UNK00",
        '[{"cp": "007"}, {"contact_name": "A", "contact_surname": "B"}]': "John Doe / Unknown, 007",
    }
    assert_maps(any_mode, format_contact, cases)


def test_is_json_object_requires_single_valid_object(spark):
    invalid = ["", "null", "[]", "[{}]", "5", "{", "{} x", "{}{}", '{"a": NaN}']
    assert_maps(
        spark, is_json_object, {' {"a": [1]}\n': True} | dict.fromkeys(invalid, False)
    )


def test_parse_json_preserves_number_formatting(any_mode):
    numbers = ["28.010", "12345678.0", "1.10", "-0", "1E+2", "9" * 2000]
    cases = {f'{{"city": "1 \\" 2", "cp": {number} }}': number for number in numbers}
    cases |= {
        f'{{"cp": {number}}}': None
        for number in ["01", "1.", ".5", "+1", "1e", "1 2", "--1"]
    }
    cases[json.dumps({"city": '"' * 200_000, "cp": 1.5})] = "1.5"
    assert_maps(any_mode, lambda col: parse_json(col, "struct<cp string>")["cp"], cases)


def test_parse_json_matches_strict_parser_on_fuzzed_input(spark):
    def reference_parse(text):
        try:
            value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
        except ValueError:
            return None
        return (value.get("cp"),) if isinstance(value, dict) else None

    rng = random.Random(0)
    tokens = '{ "a" : [ 1 , -2.50e3 , { "b" : null } , "\\"1" ] , "cp" : 1.10 }'.split()
    fuzz_tokens = [
        *tokens,
        "",
        " ",
        "\n",
        "\x0b",
        "\\",
        '"',
        "'",
        "0",
        "NaN",
        ',"c":{}',
        "}}",
        "/**/",
    ]
    texts = set()
    for _ in range(3000):
        mutated = [*tokens, ""]
        for i in rng.sample(range(len(mutated)), rng.randint(1, 2)):
            mutated[i] = rng.choice(fuzz_tokens) + rng.choice(["", mutated[i]])
        texts.add("".join(mutated))
    cases = {text: reference_parse(text) for text in texts}
    assert sum(parsed is not None for parsed in cases.values()) > 50
    assert_maps(spark, lambda col: parse_json(col, "struct<cp string>"), cases)


def test_lead_owner_is_first_listed_owner(spark):
    cases = {
        "Ada Ng , Bo": "Ada Ng",
        " , ,Bo": "Bo",
        "\t, Bo": "\t",
        " , ": None,
        None: None,
    }
    assert_maps(spark, names.lead_owner, cases)


def test_name_key_keeps_unicode_letters_and_digits(spark):
    cases = {
        "Quince & Co. 2": "quinceco2",
        "ÉCOLE 果物": "école果物",
        "-": None,
        None: None,
    }
    assert_maps(spark, names.name_key, cases)
