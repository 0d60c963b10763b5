"""Regex patterns and column expressions for detecting personal data (PII) in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Gabriele Isabel Jane Jennifer Jessica Julia "
        "Laura Linda Lucía Margaret Maria Marie María Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph José Juan "
        "Jürgen Klaus Luis Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. The abbreviated forms may end with a period.
SHORT_TITLES = ("Dr", "Mlle", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra", "Srta")
TITLES = (
    "Frau",
    "Herr",
    "Madame",
    "Miss",
    "Monsieur",
    "Señor",
    "Señora",
    "господин",
    "госпожа",
    "κυρία",
    "κύριος",
)

COUNTRY_CODE = r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_AT_DOMAIN = r"@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}"

# If several patterns match, the first takes precedence. Check digits are not validated, because a
# mistyped card number is still sensitive.
PATTERNS = {
    "email": f"{_MAILBOX}++{_AT_DOMAIN}",
    "card": r"\d{16}|[2-6]\d{3}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,13}",
}

_TITLE = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(TITLES)}) "
_CAPITALISED = r"(?:[OD]['’])?\p{Lu}[\p{Ll}\p{M}][\p{L}\p{M}]*+"
_NAME_WORD = rf"(?!{_TITLE}){_CAPITALISED}(?:-{_CAPITALISED})?"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = rf"(?=\p{{Lu}})(?:{'|'.join(_ALL_GIVEN_NAMES)})[ -]"
_FULL_NAME = (
    rf"(?:{_GIVEN}){{1,3}}(?:\p{{Lu}}\. )?{_NAME_WORD}|{_NAME_WORD}(?: {_NAME_WORD})?"
)
_PERSON = rf"{_START}(?:(?:{_TITLE}){{1,3}}|(?={_GIVEN}\p{{Lu}}))({_FULL_NAME})"


def may_have_mentions(text: Column) -> Column:
    """Return a cheap prefilter for `mention_pattern`, with no false negatives and few false positives.

    It uses the same patterns, but only tries them at `@` and at characters that can start a number, title or name.
    """
    name_prefixes = [*SHORT_TITLES, *TITLES, *_ALL_GIVEN_NAMES]
    lowercase_initials = "".join(
        sorted({word[0] for word in name_prefixes if not word[0].isupper()})
    )
    numeric_pattern = "|".join(
        pattern for kind, pattern in PATTERNS.items() if kind != "email"
    )
    # Only try the long title and name alternations on words followed by an uppercase letter.
    person_pattern = (
        rf"(?=\p{{L}}{{1,{max(map(len, name_prefixes))}}}+\.?[ -]\p{{Lu}}){_PERSON}"
    )
    candidate_pattern = (
        f"{_AT_DOMAIN}|{_START}(?:(?:{numeric_pattern}){_END}|{person_pattern})"
    )
    # Matching the first character and then using a lookbehind is faster than a lookahead at every position.
    return text.rlike(
        rf"[@+(\d\p{{Lu}}{lowercase_initials}](?<=(?={candidate_pattern}).)"
    )


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all PII mentions in the text.

    A person's name is detected by a title, or by a known given name followed by a capitalized word.
    Each word of a detected name then matches anywhere in the text, including alone or in uppercase.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    name_words = F.array_join(
        F.array_distinct(F.regexp_extract_all(full_names, F.lit(_CAPITALISED), 0)), "|"
    )
    name_pattern = F.regexp_replace(name_words, "^.+", r"|(?=\\p{Lu})(?iu:$0)")
    # Only try an email address from its first character, to avoid rescanning long runs that have no `@`.
    structured_pattern = "|".join(PATTERNS.values())
    return F.concat(
        F.lit(rf"{_START}(?:(?<![._%+-]){structured_pattern}"),
        name_pattern,
        F.lit(f"){_END}"),
    )


def entity_of(mention: Column) -> Column:
    """Return a struct with the mention's `kind` and its normalized `value`."""
    is_given_name = F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    digits = F.regexp_replace(mention, rf"^{COUNTRY_CODE}|\D", "")
    normalized_by_kind = {"email": F.lower(mention), "ip_address": mention}

    def build_entity(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    structured_cases = [
        F.when(
            mention.rlike(f"^(?:{pattern})$"),
            build_entity(kind, normalized_by_kind.get(kind, digits)),
        )
        for kind, pattern in PATTERNS.items()
    ]
    return F.coalesce(
        *structured_cases,
        F.when(is_given_name, build_entity("given_name", F.lower(mention))),
        build_entity("name", F.lower(mention)),
    )
