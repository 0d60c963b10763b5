"""Detect credentials in text using regex patterns and a compression-based novelty score.

An identifier such as `defaultAccessTokenProvider` adds few bytes to a zstandard frame that is primed with
common identifier words and already contains the surrounding code. A generated key adds as many as any
random string would. Such high-entropy strings are reported when preceded by a credential keyword.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.llm.text import null_to_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

MIN_ASSIGNED_LENGTH = 6
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile("[0-9a-f]{24,}")

# Substrings that mark the rest of their line as a sensitive context.
SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "cookie",
    "credential",
    "key",
    "pass",
    "private",
    "pwd",
    "secret",
    "signature",
    "token",
)

# Common words in identifiers, settings and placeholders.
IDENTIFIER_WORDS = tuple("""
    access account address admin algorithm api application argument array async attribute authentication
    authorization backend base bearer bucket buffer builder cache callback certificate change check class client
    cloud command common component config configuration connection content context controller cookie create
    credentials current custom data database decode default delete description development directory dummy encode
    encryption endpoint environ environment error event example exception expires factory field file filter format
    function generate get global handler hash header here host http identifier identity index information initialize
    input insert instance interface internal json key length list load local location login main manager master
    message metadata method middleware model module name network number object options output parameter parse
    password path placeholder policy prefix primary private process production project properties provider public
    query random read refresh region registry replace repository request reset resource response result sample
    schema secret security server service session settings shared signature signing source storage store string
    system template test timeout token type update user username util validate value variable version write your
    """.split())

_CANDIDATE = re.compile("[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}")
_HEXADECIMAL = re.compile("[0-9-]*+[a-f][0-9a-f-]*", re.I)
_SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.I | re.A)

_NEXT_LINE = re.compile(
    r"""
    (?: .?\n | (?:[\x20\t\r"'+] | \\r | \\(?!n))*+ (?:\n | \\n) )  # a line break, real or escaped
    (?: [\s"'\#*>] | \\[rn]? | (?:\+|//)(?=[\s"']) )*+             # indentation, quotes and comment signs
    (?!-----) ( [\w+/-] (?:[\w+/.-]* [\w+/-])? ={0,2} )
    """,
    re.X | re.A,
)
_VALUE_END = re.compile(
    r"""(?<==)\s|[\x20\t\r]*+(?:\Z|[\n\\<]|-----END|["'`](?!\x20*:))"""
)
_KEY_BEGIN = re.compile(r"KEY-----(?:\\[rn]|\W)*+\Z")
_KEY_END = re.compile(r"(?<==)|(?:\\[rn]|[^\w-])*+-----END")


class Span(NamedTuple):
    """A detected secret, as code point offsets with an exclusive end. `novelty` is set only for kind `novel`.

    `name_start` is set only for kind `assign`: it marks the start of the assignment, and the span covers the value.
    """

    kind: str
    start: int
    end: int
    novelty: float | None = None
    name_start: int | None = None


@dataclass(frozen=True)
class NoveltyThresholds:
    """Thresholds for reporting a candidate string of 16 or more key characters.

    Novelty is the increase in compressed size divided by the entropy of a random string of the same length and
    alphabet. A sensitive word must appear within `reach` characters before the candidate on the same line, or on
    the previous line if the candidate starts a line. `context` characters on either side are compressed with it.
    Near other key material a random string's novelty varies around 1, so `min_novelty` is set below that.
    """

    min_novelty: float = 0.9
    reach: int = 48
    context: int = 256
    identifier_words: Sequence[str] = IDENTIFIER_WORDS


def find_secrets(
    docs: DataFrame, test: NoveltyThresholds = NoveltyThresholds()
) -> DataFrame:
    """Add a `secrets` column: an array of `Span` sorted by start offset, then by kind in `KINDS` order.

    `assign` is a value assigned to a name like `password`, `access` a cloud access key and `hex` a long
    run of hex digits; these may overlap. `novel` is an incompressible string that none of them covers.
    A multiline key gets one span per line, including lines that are short or compress well.
    Null and empty texts have no secrets. Rows are scanned independently, without a shuffle.
    """
    span_type = pa.struct(
        zip(
            Span._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()],
        )
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(test)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
            )

    return_type = "array<struct<kind: string, start: long, end: long, novelty: double, name_start: long>>"
    return docs.withColumn(
        "secrets", F.arrow_udf(scan, return_type)(null_to_empty("text"))
    )


class _Scanner:
    def __init__(self, test: NoveltyThresholds):
        self.test = test
        dictionary = zstandard.ZstdCompressionDict(
            _case_variants(test.identifier_words).encode(),
            dict_type=zstandard.DICT_TYPE_RAWCONTENT,
        )
        # Lower compression levels miss the short matches on individual words in an identifier.
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def spans(self, text: str) -> list[Span]:
        findings = [
            Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)
        ]
        findings += [Span("hex", *match.span()) for match in _HEX_RUN.finditer(text)]
        lower_text = text.lower()
        if any(word in lower_text for word in SENSITIVE_WORDS):
            matches = (
                match
                for match in _ASSIGNMENT.finditer(text)
                if len(match[2]) >= MIN_ASSIGNED_LENGTH
            )
            findings += [
                Span("assign", *match.span(2), name_start=match.start())
                for match in matches
            ]
            findings += self._novel(text, findings)
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _novel(self, text: str, pattern_spans: Iterable[Span]) -> list[Span]:
        covered = bytearray(len(text))
        for span in pattern_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        findings: list[Span] = []
        end = 0
        while candidate := _CANDIDATE.search(text, end):
            start, end = candidate.span()
            if not self._is_sensitive(text, start) or (
                all(covered[start:end]) and not _NEXT_LINE.match(text, end)
            ):
                continue
            lines = self._wrapped_lines(text, start, end)
            end = lines[-1].end
            if any(self._is_novel(text, line) for line in lines):
                findings += [
                    line for line in lines if not all(covered[line.start : line.end])
                ]
        return findings

    def _wrapped_lines(self, text: str, start: int, end: int) -> list[Span]:
        """Return spans for a candidate, its equal-length or novel continuation lines, and any shorter final line."""
        if text.endswith("\\n", 0, start + 1) and text.startswith(("\\n", "\\r"), end):
            # Skip the "n" of an escaped newline, which is not part of the key.
            start += 1
        lines = [Span("novel", start, end, self._novelty(text, start, end))]
        while next_match := _NEXT_LINE.match(text, end):
            prev_line, (start, end) = lines[-1], next_match.span(1)
            line = Span("novel", start, end, self._novelty(text, start, end))
            gap = text[prev_line.end : start]
            shorter_by = (prev_line.end - prev_line.start) - (end - start)
            is_wrapped = len(lines) > 1
            at_value_end = _VALUE_END.match(text, end)
            can_continue = is_wrapped or (
                self._is_novel(text, prev_line) and (at_value_end or gap.endswith("\n"))
            )
            if (at_value_end and not shorter_by) or (
                can_continue and self._is_novel(text, line)
            ):
                lines.append(line)
                continue
            # The final line may be too short to score, so detect it by position. Base64 padding ends the key.
            at_key_end = _KEY_END.match(text, end) or (
                is_wrapped and gap.count("\n") < 2
            )
            if (
                at_key_end
                and at_value_end
                and shorter_by > 0
                and text[prev_line.end - 1] != "="
            ):
                lines.append(line)
            break
        return lines

    def _is_novel(self, text: str, line: Span) -> bool:
        return line.novelty >= self.test.min_novelty and bool(
            _CANDIDATE.match(text, line.start, line.end)
        )

    def _is_sensitive(self, text: str, start: int) -> bool:
        prefix = text[max(0, start - self.test.reach) : start]
        return bool(
            _SENSITIVE.search(prefix.rstrip().rpartition("\n")[2])
            or _KEY_BEGIN.search(prefix)
        )

    def _novelty(self, text: str, start: int, end: int) -> float:
        candidate = text[start:end]
        window = text[max(0, start - self.test.context) : end + self.test.context]
        # Remove every occurrence of the candidate, or a repeated key would compress against its own copy.
        context = window.replace(candidate, "")
        added_bytes = self._compressed_size(
            context + candidate
        ) - self._compressed_size(context)
        bits_per_character = 4 if _HEXADECIMAL.fullmatch(candidate) else 6
        return 8 * added_bytes / (len(candidate) * bits_per_character)

    def _compressed_size(self, text: str) -> int:
        # The compressor does not search its last input bytes, so pad to let matches reach the end of the text.
        return len(self.compressor.compress(text.encode() + b"\n" * 12))


def _case_variants(identifier_words: Sequence[str]) -> str:
    """Return the words joined in `snake_case`, `CONSTANT_CASE` and `CamelCase` as a single string."""
    snake_case = "_".join(identifier_words)
    return f"_{snake_case}_{snake_case.upper()}_{snake_case.title().replace('_', '')}"
