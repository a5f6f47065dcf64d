"""All PII and secrets in these tests are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from tests.building import values
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_texts, make_texts_df
from tickertide.llm import queries
from tickertide.llm.pseudonyms import pseudonymize, restore

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = [
    "+1 (212) 555-0142",
    "212-555-0142",
    "+12125550142",
    "+44 20 7946 0958",
    "+1 (152) 555-0142",
]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "02/29/2024": "%m/%d/%Y",
    "29.02.2024": "%d.%m.%Y",
    "February 29, 2024": "%B %d, %Y",
}
IBANS = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
VALID_PII = [
    *CARDS,
    *PHONES,
    *DATES,
    *IBANS,
    "123-45-6789",
    "667-01-0001",
    "203.0.113.25",
    "Ann.Lee7@mail.example.com",
]
INVALID_PII = [
    "4111111111111112",
    "2023-02-30",
    "13/13/2020",
    "1850-01-01",
    "666-12-3456",
    "300.1.2.3",
    "01.2.3.4",
]
INVALID_PII += [
    "GB83 WEST 1234 5698 7654 32",
    "1.2.3.4.5",
    "x4111111111111111",
    "0.4111111111111111",
    "version 4.0. @home",
]


def transform_texts(spark, texts, transform=pseudonymize, secret="one"):
    return [
        text
        for _, text in values(
            transform(make_texts_df(spark, enumerate(texts)), secret), "doc_id", "text"
        )
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_valid_card_number(number):
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(number))
    )
    return (
        number[0] in "23456"
        and sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    )


@pytest.fixture(scope="module")
def pseudonym(spark):
    return dict(
        zip(VALID_PII + INVALID_PII, transform_texts(spark, VALID_PII + INVALID_PII))
    )


def test_replaces_only_valid_pii_and_preserves_format(pseudonym):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    assert [
        value for value, replacement in pseudonym.items() if replacement != value
    ] == VALID_PII
    assert all(
        to_format_mask(pseudonym[value]) == to_format_mask(value)
        for value in VALID_PII
        if not value.startswith("February")
    )


def test_pseudonyms_pass_validation(pseudonym):
    assert all(is_valid_card_number(extract_digits(pseudonym[card])) for card in CARDS)
    for iban in IBANS:
        normalized = pseudonym[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    assert ipaddress.IPv4Address(pseudonym["203.0.113.25"])
    assert pseudonym["Ann.Lee7@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats_and_documents(spark, pseudonym):
    assert len({extract_digits(pseudonym[card]) for card in CARDS[:3]}) == 1
    assert len({extract_digits(pseudonym[phone])[-10:] for phone in PHONES[:3]}) == 1
    assert (
        len(
            {
                datetime.strptime(pseudonym[date_str], date_format)
                for date_str, date_format in DATES.items()
            }
        )
        == 1
    )
    template = "{} paid ({}), from {}.\nOn {}T10:00 call {} {}"
    pii_values = [
        "Ann.Lee7@mail.example.com",
        CARDS[1],
        "203.0.113.25",
        "2024-02-29",
        PHONES[0],
        CARDS[0],
    ]
    assert transform_texts(spark, [template.format(*pii_values)]) == [
        template.format(*map(pseudonym.get, pii_values))
    ]


def test_pseudonyms_depend_on_secret_and_are_reversible(spark, pseudonym):
    assert not set(transform_texts(spark, VALID_PII, secret="two")) & set(
        pseudonym.values()
    )
    assert transform_texts(spark, pseudonym.values(), restore) == list(pseudonym)


def test_pseudonymization_is_a_permutation_within_a_format(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    dates = [
        date.fromordinal(date(2019, 1, 1).toordinal() + offset).isoformat()
        for offset in range(1000)
    ]
    new_addresses, new_dates = (
        text.split()
        for text in transform_texts(spark, [" ".join(addresses), " ".join(dates)])
    )
    assert sorted(new_addresses) == addresses != new_addresses
    assert len({date.fromisoformat(date_str) for date_str in new_dates}) == len(dates)


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "7" * 50_000),
        (51, "a" * 50_000 + "@"),
        (52, "x"),
        (52, "x"),
    ]
    docs_df = make_texts_df(spark, rows, "doc", "values", "values_replaced")
    result_df = pseudonymize(docs_df, "one")
    assert result_df.columns == docs_df.columns
    assert values(result_df, *result_df.columns) == [
        (*row, "doc", "values", 0) for row in rows
    ]
    assert pseudonymize(docs_df.limit(0), "one").count() == 0


def test_replaces_all_sample_pii_without_python_udfs_or_shuffles(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    result_df = queries.pseudonymized_documents(spark, data_dir)
    texts = load_sample_texts(data_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in result_df.collect():
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert row.values_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])
