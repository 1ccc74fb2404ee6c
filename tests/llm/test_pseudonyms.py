"""Tests that pseudonyms are valid, preserve format and referential integrity, and form a permutation. All values are fake."""

import hashlib
import ipaddress
import random
import re
import struct
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import jobs
from tallyfold.llm.pseudonyms import feistel, pseudonymize
from tests.llm.corpus import collect_column_by_id, documents, read_sample_rows
from tests.support import physical_plan


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(symbol, 36))
                for symbol in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def pseudonymize_texts(spark, texts, secret="made up"):
    return collect_column_by_id(pseudonymize(documents(spark, texts), secret), "text")


VALID_IDENTIFIERS = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("iban", "FR14 2004 1010 0505 0001 3M02 606", passes_mod_97),
    ("ssn", "899-01-0001", re.compile(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)").match),
    ("phone", "+1 (202) 555-0143", re.compile(r"\+1 ").match),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 ").match),
    ("ipv4", "192.0.2.15", ipaddress.ip_address),
    ("iban", "gb82 west 1234 5698 7654 32", passes_mod_97),
    ("date", "2000-02-29", date.fromisoformat),
    ("date", "25/12/1990", lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12),
    ("date", "1990/12/25", lambda value: datetime.strptime(value, "%Y/%m/%d")),
    ("date", "3/5/1990", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    ("date", "3.11.1990", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("email", "Jo.Nobody7@example.com", re.compile(r".*@example\.com").fullmatch),
]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    docs_df = documents(
        spark, [f"😀 é ({value}), {value}." for _, value, _ in VALID_IDENTIFIERS]
    )
    for row, (kind, value, is_valid) in zip(
        pseudonymize(docs_df, "made up").orderBy("doc_id").collect(),
        VALID_IDENTIFIERS,
        strict=True,
    ):
        pseudonym = row.text[5 : 5 + len(value)]
        assert row.text == f"😀 é ({pseudonym}), {pseudonym}." and row[f"n_{kind}"] == 2
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )


def test_detects_pii_adjacent_to_numbers_or_times(spark):
    card, iban, iso_date = values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "1987-06-05",
    ]
    cases = [
        (card, "in 2024 {}"),
        (card, "{} 2027"),
        (card, "2023 2024 {} 1227."),
        (card, "{0} {0}"),
    ]
    cases += [(card, "AB12 {}"), (card, "ref 555 123 {}"), (iban, "AB12 {}")]
    cases += [(iban, "{} 12 times"), (iban, "{} 2024"), (iso_date, "{}T08:30:00Z")]
    pseudonyms = dict(zip(values, pseudonymize_texts(spark, values)))
    assert all(pseudonym != original for original, pseudonym in pseudonyms.items())
    actual = pseudonymize_texts(
        spark, [template.format(value) for value, template in cases]
    )
    assert actual == [template.format(pseudonyms[value]) for value, template in cases]


def test_replaces_and_counts_every_card_in_consecutive_digit_groups(spark):
    # The card numbers and date are fake test data.
    values = [
        "4111 1111 1111 1111",
        "5500 0000 0000 0004",
        "3782 822463 10005",
        "1987-06-05",
    ]
    cases = {
        "2024 {0} 12/27": 1,
        "2024 {0} {1}": 2,
        "{0}-{0} {1} 7": 3,
        "2024 {0} {3}": 1,
        "2024 {0} {2} {1}": 3,
    }
    cases |= {"2023 2024 2025 {2}": 1, "2024 " * 5000 + "{0}": 1, "2024 " * 5000: 0}
    pseudonyms = pseudonymize_texts(spark, values)
    result_df = pseudonymize(
        documents(spark, [template.format(*values) for template in cases]), "made up"
    )
    actual = [(row.text, row.n_card) for row in sorted(result_df.collect())]
    assert actual == [
        (template.format(*pseudonyms), n_cards) for template, n_cards in cases.items()
    ]


def reference_scramble(value: str, kind: str) -> str:
    key = hashlib.sha256(b"made up").hexdigest()
    state = [int(digit) for digit in digits(value)]
    for round_num in range(1, 11):
        message = ",".join(
            map(
                str,
                [
                    f"{key}/{kind}",
                    round_num,
                    *[10] * len(state),
                    *state[1 - round_num % 2 :: 2],
                ],
            )
        )
        shifts = struct.unpack(">32H", hashlib.sha512(message.encode()).digest())
        state[round_num % 2 :: 2] = [
            (digit + shift) % 10
            for digit, shift in zip(state[round_num % 2 :: 2], shifts)
        ]
    return re.sub(r"\d", lambda _: str(state.pop(0)), value)


def test_pseudonyms_match_reference_feistel_regardless_of_prefix(spark):
    def append_check_digit(body):
        return next(body + digit for digit in "0123456789" if passes_luhn(body + digit))

    def generate_card_case():
        body = re.sub(
            "#",
            lambda _: rng.choice("0123456789"),
            rng.choice(["### #### #### ###", "#" * 14]),
        )
        return append_check_digit(f"4{body}"), append_check_digit(
            f"4{reference_scramble(body, 'card')}"
        )

    def generate_phone_case():
        number = re.sub("#", lambda _: rng.choice("0123456789"), "(###) ###-####")
        return number, reference_scramble(number, "phone")

    rng, cases = random.Random(0), []
    # No IBAN has check digits 00 or 01, so these IBAN-like prefixes cannot pass validation by chance.
    prefixes = [
        "AB01 ",
        "ref 555 123 ",
        "DE00 ",
        "+44 20 ",
        "13/13/",
        "é ",
        "\ue004\ue006 ",
        "\n",
    ]
    for _ in range(60):
        parts = [
            (
                rng.choice(prefixes),
                rng.choice([generate_card_case, generate_phone_case])(),
            )
            for _ in range(rng.randrange(1, 5))
        ]
        cases.append(
            [", ".join(prefix + pair[i] for prefix, pair in parts) for i in (0, 1)]
        )
    assert pseudonymize_texts(spark, [original for original, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_replaces_entire_email_local_part_with_accents(spark):
    [pseudonym] = pseudonymize_texts(spark, ["josé.garcía@example.org"])
    assert re.fullmatch(
        r"(?!jos)[a-z]{3}[à-ö]\.(?!garc)[a-z]{4}[à-ö][a-z]@example\.org", pseudonym
    )


def test_secret_is_required_and_key_does_not_leak_into_plan(spark, data_dir):
    with pytest.raises(RuntimeError, match=jobs.SECRET_CONF_KEY):
        jobs.pseudonymized_documents(spark, data_dir)
    plan = physical_plan(jobs.pseudonymized_documents(spark, data_dir, "made up"))
    assert "/card" in plan and hashlib.sha256(b"made up").hexdigest() not in plan


def test_invalid_identifiers_are_unchanged(spark):
    values = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-12-3456",
        "1.2.3.4.5",
        "256.1.1.1",
        "1900-02-29",
    ]
    values += [
        "31.04.2020",
        "13/13/2020",
        "x4111111111111111",
        "version 2.0",
        "me @ home",
        "9" * 5000,
        "a." * 5000 + "@",
    ]
    values += ["2020 2021 2022 2023 2024", "1000 " * 5000]
    assert pseudonymize_texts(spark, values) == values


def test_pseudonyms_are_consistent_across_formats_and_differ_across_secrets(spark):
    values = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (202) 555-0143",
        "202.555.0143",
    ]
    values += [
        "1987-06-05",
        "05.06.1987",
        "06/05/1987",
        "jo@example.com",
        "JO@example.com",
    ]
    actual = pseudonymize_texts(spark, values)
    assert (
        actual[0] == digits(actual[1])
        and digits(actual[2])[1:] == digits(actual[3])
        and actual[7] == actual[8].lower()
    )
    assert (
        len(
            {*map(datetime.strptime, actual[4:7], ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"))}
        )
        == 1
    )
    assert not set(actual) & set(
        pseudonymize_texts(spark, values, "another made-up secret")
    )


def test_feistel_network_permutes_entire_domain(spark):
    symbols_df = spark.range(630).selectExpr(
        "array(int(id % 7), int(id div 7 % 10), int(id div 70)) AS old"
    )
    pairs = symbols_df.select(
        "old", feistel(F.col("old"), F.lit([7, 10, 9]), "made up")
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 97), 73_048)
    ]
    pseudonyms = {
        date.fromisoformat(value)
        for value in pseudonymize_texts(spark, [" ".join(dates)])[0].split()
    }
    assert len(pseudonyms) == len(dates) and all(
        1900 <= pseudonym.year <= 2099 for pseudonym in pseudonyms
    )


def test_replaces_only_selected_pii_types(spark):
    docs_df = documents(spark, ["192.0.2.15 jo@example.com"])
    [text] = collect_column_by_id(pseudonymize(docs_df, "made up", ["email"]), "text")
    assert text.startswith("192.0.2.15 ") and " jo@" not in text
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "made up", ["name"])


def test_replaces_pii_and_preserves_other_text_in_sample_documents(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b|\b\d{16}\b", re.ASCII
    )
    n_values = 0
    for row, output_text in zip(
        read_sample_rows(data_dir, "documents"),
        collect_column_by_id(
            jobs.pseudonymized_documents(spark, data_dir, "made up"), "text"
        ),
    ):
        values = [
            value
            for value in pii_pattern.findall(row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert pii_pattern.sub("", output_text) == pii_pattern.sub(
            "", row["text"]
        ) and not any(value in output_text for value in values)
        n_values += len(values)
    assert n_values > 20
