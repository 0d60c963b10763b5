"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic test data."""

from __future__ import annotations

import hmac
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, read_stored_documents
from tests.support import assert_same_rows, collect_sorted_rows
from tiergate.llm.personal_data import (
    GIVEN_NAMES,
    SHORT_TITLES,
    TITLES,
    may_have_mentions,
    mention_pattern,
)
from tiergate.llm.queries import with_surrogates
from tiergate.llm.rows import attach_by_row
from tiergate.llm.surrogate_values import hmac_sha256
from tiergate.llm.surrogates import replace_personal_data

TEXTS = {
    "email": "jo.doe42@mail.example.com",
    "email in capitals": "JO.DOE42@MAIL.EXAMPLE.COM",
    "colleague": "kim@mail.example.com",
    "card": "4111111111111111",
    "grouped card": "4111-1111-1111-1111",
    "phone": "+1 (202) 555-0143",
    "local phone": "202.555.0143",
    "foreign phone": "+49 30 5550 1234",
    "national id": "900-12-3456",
    "address": "192.0.2.17",
    "story": "Maria Lopez met Mr. John O'Brien. Later LOPEZ thanked John, and Maria left.",
    "sequel": "Ms. Lopez agreed.",
    "russian": "Ольга Смирнова и Иван Петров",
    "greek": "Νικόλαος Παππάς",
    "harmless": "Version 1.2.3.4.5 of 2024-01-15 costs 1,299.00 at 10:30; see a4111111111111111b. The Apache License.",
    "crowded": "(kim@mail.example.com,202-555-0143)### 192.0.2.17!! 4111111111111111$$$",
}


@pytest.fixture(scope="module")
def replaced(spark):
    result_df = replace_personal_data(
        documents(spark, enumerate(TEXTS.values())), key="one"
    )
    return dict(zip(TEXTS, [row.text for row in result_df.orderBy("doc_id").collect()]))


def to_format_mask(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.mark.parametrize("name", list(TEXTS)[:10])
def test_surrogate_changes_value_and_preserves_format(replaced, name):
    assert replaced[name] != TEXTS[name]
    assert to_format_mask(replaced[name]) == to_format_mask(TEXTS[name])


def test_surrogates_are_valid_for_their_pii_type(replaced):
    digits = [int(digit) for digit in reversed(replaced["card"])]
    assert (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )
    assert replaced["card"][0] == "4" and replaced["foreign phone"].startswith("+49 ")
    assert ipaddress.ip_address(replaced["address"]).version == 4
    assert replaced["email"].endswith(".com")


def test_entity_gets_same_surrogate_across_formats(replaced):
    phone = replaced["local phone"].replace(".", "-")
    assert replaced["email in capitals"] == replaced["email"].upper()
    assert replaced["colleague"].split("@")[1] == replaced["email"].split("@")[1]
    assert replaced["grouped card"].replace("-", "") == replaced["card"]
    assert replaced["phone"] == f"+1 ({phone[:3]}) {phone[4:]}"
    assert (
        replaced["crowded"]
        == f"({replaced['colleague']},{phone})### {replaced['address']}!! {replaced['card']}$$$"
    )


def test_names_preserve_gender_and_coreference(replaced):
    match = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\w+) (\S+)\. Later (\w+) thanked \3, and \1 left\.",
        replaced["story"],
    )
    female_name, female_surname, male_name, male_surname, uppercase_surname = (
        match.groups()
    )
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Maria",
        "Lopez",
        "John",
        "O'Brien",
    }
    assert (
        uppercase_surname == female_surname.upper()
        and to_format_mask(male_surname) == "A'Aaaaa"
    )
    assert replaced["sequel"] == f"Ms. {female_surname} agreed."


def test_names_preserve_script_and_gendered_endings(replaced):
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+ова) и (\w+) ([А-Я][а-я]+ов)", replaced["russian"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & set(
        TEXTS["russian"].split()
    )
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]+", replaced["greek"])[1]
        in GIVEN_NAMES["greek", "male"]
    )


def test_non_pii_numbers_and_capitalized_words_are_unchanged(replaced):
    assert replaced["harmless"] == TEXTS["harmless"]


def test_surrogate_is_deterministic_per_key(spark, replaced):
    docs_df = documents(spark, [(99, TEXTS["email"])])
    assert replace_personal_data(docs_df, key="one").first().text == replaced["email"]
    assert replace_personal_data(docs_df, key="two").first().text != replaced["email"]


def test_surrogates_avoid_collisions_and_original_values_in_small_value_space(spark):
    addresses = [f"{n:02}@1.com" for n in range(100)] + [
        f"{a}.{b}.{c}.1" for a in "123456" for b in "123456" for c in "123"
    ]
    surrogates = (
        replace_personal_data(documents(spark, [(1, " ".join(addresses))]), key="one")
        .first()
        .text.split()
    )
    assert len(set(surrogates) - set(addresses)) == len(addresses)


def test_preserves_edge_case_rows_and_scans_long_texts_fully(spark):
    rows_with_card = [
        (doc_id, text and f"{text} {TEXTS['card']}", source)
        for doc_id, text, source in edge_case_rows()
    ]
    result = collect_sorted_rows(
        replace_personal_data(documents(spark, rows_with_card)).drop("replaced")
    )
    (card,) = {text[-16:] for _, text, _ in result if text}
    assert card != TEXTS["card"]
    assert_same_rows(
        result,
        [
            (doc_id, text and f"{text} {card}", source)
            for doc_id, text, source in edge_case_rows()
        ],
    )


def test_joins_only_documents_with_pii_and_passes_others_through(
    spark, monkeypatch, replaced
):
    joined_rows = []

    def attach_by_row_spy(docs_df, annotations_df):
        joined_rows.extend(collect_sorted_rows(docs_df))
        return attach_by_row(docs_df, annotations_df)

    monkeypatch.setattr("tiergate.llm.surrogates.attach_by_row", attach_by_row_spy)
    clean_rows = [
        *edge_case_rows(),
        (5, TEXTS["harmless"], "a"),
        (6, "X" * 100_000, "a"),
    ]
    pii_rows = [(doc_id, TEXTS["email"], "b") for doc_id in (4, 4, None)]
    result_df = replace_personal_data(
        documents(spark, clean_rows + pii_rows), key="one"
    )
    replaced_rows = [
        (doc_id, replaced["email"], source, ["email"]) for doc_id, _, source in pii_rows
    ]
    assert result_df.dtypes[-1] == ("replaced", "array<string>")
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*row, []) for row in clean_rows] + replaced_rows,
    )
    assert_same_rows(joined_rows, pii_rows)


def test_mention_prefilter_has_no_false_negatives(spark):
    given_names = [name for names in GIVEN_NAMES.values() for name in names]
    people = [
        f"{word} Quux"
        for word in (
            *given_names,
            *SHORT_TITLES,
            *TITLES,
            *(f"{title}." for title in SHORT_TITLES),
        )
    ]
    edge_cases = [
        "Dr. господин Ёж",
        "Anna-Lena Ü",
        "Anna-Lena",
        "John Q. Quux",
        "Ms O'Quux",
        "Dr 𐐀𐐨",
        "𐐨_@é-1.рф",
    ]
    numbers = [
        "(202)555-0143",
        "+12025550143",
        "3714 496353 98431",
        "4111 1111 1111 1111",
    ]
    samples = [*TEXTS.values(), *edge_cases, *numbers]
    rng = random.Random(1)
    separators = ["", " ", "\n", ".", "-", "(", "+", "@", "x", "7", "🙂", "𐐨"]
    fragments = [
        text[rng.randrange(3) : rng.choice([None, -1, 9])]
        for text in samples * 20 + people
    ]
    fuzzed = [
        "".join(
            rng.choice(pool)
            for pool in (separators, fragments, separators, fragments, separators)
        )
        for _ in range(2000)
    ]
    text_col = F.col("text")
    docs_df = documents(spark, enumerate(samples + people + fuzzed))
    matched_df = docs_df.where(F.regexp_like(text_col, mention_pattern(text_col)))
    assert matched_df.count() > 1000
    assert collect_sorted_rows(matched_df.where(~may_have_mentions(text_col))) == []


def test_replaces_pii_in_sample_and_preserves_other_text(spark, sample_dir):
    pii_re = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\(\d{3}\) \d{3}-\d{4}"
    )
    result = {
        row.doc_id: row.text for row in with_surrogates(spark, sample_dir).collect()
    }
    texts = {doc_id: text for doc_id, text, _ in read_stored_documents(sample_dir)}
    original_pii = {value for text in texts.values() for value in pii_re.findall(text)}
    assert original_pii and not original_pii & {
        value for text in result.values() for value in pii_re.findall(text)
    }
    assert {n: pii_re.sub("", text) for n, text in result.items()} == {
        n: pii_re.sub("", t) for n, t in texts.items()
    }


@pytest.mark.parametrize("key", [b"short", b"long" * 40])
def test_hmac_sha256_matches_standard_library(spark, key):
    assert (
        spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()[0]
        == hmac.digest(key, "é".encode(), "sha256").hex()
    )
