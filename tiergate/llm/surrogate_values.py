"""Generate realistic surrogate values and format them to match the originals."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiergate.llm.personal_data import COUNTRY_CODE, GIVEN_NAMES
from tiergate.llm.text import let, null_to_empty

# Replacement characters by character class, preserving script and mapping vowels to vowels. The first match wins.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחלסערשת",
    r"\p{IsHan}": "安白方高何金林马山田文周",
    r"\p{L}": "bcdfghklmnprstvz",
}

# Name endings that indicate gender. Surrogates preserve them.
GENDERED_ENDINGS = "ová ova ov eva ev ska ski a o ова ов ева ев ина ин ская ский а я ος ου ης ας η α".split()

# After this many collisions an entity gets longer values, since its format may have no unused values left.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 of `message` as a hex string."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def generate_surrogate(entity: Column, key: bytes, attempt: Column) -> Column:
    """Generate a value of the entity's kind and format, deterministic for a given key and attempt number."""
    kind, value = entity["kind"], entity["value"]
    extra_attempts = F.greatest(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0))

    def generate_from_seed(seed: Column) -> Column:
        # Preserve the first digit, which identifies the card network or trunk prefix.
        trailing_digits = F.concat(
            F.substr(value, F.lit(2)), F.repeat(F.lit("0"), extra_attempts)
        )
        digits = F.concat(
            F.left(value, F.lit(1)), _scramble_text(trailing_digits, seed)
        )
        padded_value = F.concat(F.repeat(F.lit("ba"), extra_attempts), value)
        return (
            F.when(kind == "given_name", _build_given_name_map(key)[value])
            .when(kind == "name", _generate_name(padded_value, seed))
            .when(kind == "email", _generate_email(padded_value, seed, key))
            .when(
                kind == "ip_address", _generate_ip_address(value, seed, extra_attempts)
            )
            .when(kind == "card", let(digits, _with_check_digit))
            .otherwise(digits)
        )

    return let(
        hmac_sha256(key, F.concat_ws("\n", kind, attempt.cast("string"), value)),
        generate_from_seed,
    )


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, country code and capitalization to the surrogate."""
    country_code = F.regexp_extract(mention, f"^{COUNTRY_CODE}", 0)
    separators = F.split(F.regexp_replace(mention, f"^{COUNTRY_CODE}", ""), r"\d")
    cased_chars = F.zip_with(
        _split_characters(surrogate),
        _split_characters(mention),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    number = F.concat(
        country_code, interleave(separators, _split_characters(surrogate))
    )
    return (
        F.when(kind.isin("card", "national_id", "phone"), number)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(cased_chars, ""))
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays into one string."""
    return F.array_join(
        F.zip_with(
            left, right, lambda x, y: F.concat(null_to_empty(x), null_to_empty(y))
        ),
        "",
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _scramble_text(text: Column, seed: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            *[
                F.when(char.rlike(pattern), choices)
                for pattern, choices in ALPHABETS.items()
            ],
            char,
        )
        return let(
            alphabet,
            lambda choices: F.substring(
                choices, _below(F.length(choices), seed, index) + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(_split_characters(text), replace_char), "")


def _below(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next in a keyed cyclic permutation of names with the same script and gender."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _generate_name(name: Column, seed: Column) -> Column:
    pattern = f"^(..+?)({'|'.join(GENDERED_ENDINGS)})?$"
    return F.concat(
        _scramble_text(F.regexp_extract(name, pattern, 1), seed),
        F.regexp_extract(name, pattern, 2),
    )


def _generate_email(address: Column, seed: Column, key: bytes) -> Column:
    """Generate an email address, mapping each domain consistently and preserving the top-level domain."""
    local_part, domain, tld = (
        F.regexp_extract(address, r"^(.*)(@.*)(\..*)$", group) for group in (1, 2, 3)
    )
    surrogate_domain = let(
        hmac_sha256(key, domain),
        lambda domain_seed: _scramble_text(domain, domain_seed),
    )
    return F.concat(_scramble_text(local_part, seed), surrogate_domain, tld)


def _generate_ip_address(
    address: Column, seed: Column, extra_attempts: Column
) -> Column:
    """Generate an IP address that preserves each octet's digit count, falling back to any octets, then to IPv6."""

    def generate_octet(octet: Column, i: Column) -> Column:
        low, n_values = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return F.when(extra_attempts == 0, low + _below(n_values, seed, i)).otherwise(
            1 + _below(F.lit(254), seed, i)
        )

    ipv4 = F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )
    ipv6 = F.concat(
        F.lit("2001:db8"), F.regexp_replace(F.left(seed, F.lit(24)), "....", ":$0")
    )
    return F.when(extra_attempts <= MAX_FORMAT_PRESERVING_ATTEMPTS, ipv4).otherwise(
        ipv6
    )


def _with_check_digit(number: Column) -> Column:
    """Replace the number's last digit with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.reverse(_split_characters(payload).cast("array<int>"))
    weighted = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit)
    )
    return F.concat(
        payload,
        F.pmod(
            -F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit), 10
        ).cast("string"),
    )
