"""Tests for secret scanning. All keys and passwords are synthetic test data."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    read_stored_documents,
)
from tiergate.llm.queries import secret_findings
from tiergate.llm.secret_scan import PATTERN_KINDS, find_secrets

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    rows = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [[tuple(span)[:3] for span in row.secrets] for row in rows]


def key(seed, n_bytes=24):
    return base64.b64encode(random.Random(seed).randbytes(n_bytes)).decode()


def make_key_lines(seed, n_bytes):
    return re.findall(".{1,64}", key(seed, n_bytes))


def make_pem_block(lines, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN MADE-UP PRIVATE KEY-----",
            *lines,
            "-----END MADE-UP PRIVATE KEY-----",
        ]
    )


def reported(spark, texts):
    return [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan(spark, texts))
    ]


def test_pattern_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9" * 4,
        "0af3" * 3,
        "abc",
        "🙂",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)] + [
        text for _, text, _ in edge_case_rows()
    ]
    pattern_spans = [
        [span for span in spans if span[0] in PATTERN_KINDS]
        for spans in scan(spark, texts)
    ]
    assert pattern_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == set(PATTERN_KINDS)


def test_detects_random_keys_in_sensitive_context(spark):
    contexts = [
        "Authorization: Bearer {}",
        'client.connect(host, signing_key="{}")',
        "é🙂 the password is {} for now",
    ]
    keys = [key(seed, 15 + seed % 40) for seed in range(300)]
    texts = [contexts[i % 3].format(secret) for i, secret in enumerate(keys)]
    detected = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan(spark, texts))
    ]
    assert sum(
        matches == [secret] for matches, secret in zip(detected, keys)
    ) >= 0.98 * len(keys)


def test_ignores_identifiers_placeholders_and_strings_without_context(spark):
    texts = [
        "auth = defaultAccessTokenProvider(config)",
        "put your key in YOUR_SERVICE_ACCOUNT_KEY_HERE",
        "key = settings.database.connection_string",
        "Authorization: Bearer xxxxxxxxxxxxxxxxxxxxxxxx",
        "def zqXv7KwpLm2RtyUb9(): pass\nkey = zqXv7KwpLm2RtyUb9_cached",
        f"the key is lost\nimage: {key(1)}",
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_detects_all_spans_of_repeated_or_wrapped_keys(spark):
    repeated = f"auth({key(1)})\nauth({key(1)})"
    wrapped = "\n".join(
        ["-----BEGIN MADE-UP PRIVATE KEY-----", key(2, 48), key(3, 48), key(4, 48)]
    )
    assert [len(spans) for spans in scan(spark, [repeated, wrapped])] == [2, 3]


@pytest.mark.parametrize("n_lines", [2, 26, 50])
def test_detects_all_key_lines_including_short_last_line(spark, n_lines):
    # The keys are synthetic test data.
    keys = [make_key_lines(seed, 48 * n_lines - seed % 48) for seed in range(200)]
    assert reported(spark, [make_pem_block(lines) for lines in keys]) == keys


def test_low_entropy_line_does_not_end_multiline_key(spark):
    # The key and its line of zero bytes are synthetic test data.
    lines = make_key_lines(1, 48 * 8)
    keys = [[*lines[:i], "A" * 64, *lines[i:]] for i in range(9)]
    assert reported(spark, [make_pem_block(lines) for lines in keys]) == keys


def test_multiline_key_continues_after_line_breaks_and_pattern_matches(spark):
    # The key is synthetic test data.
    lines = make_key_lines(2, 48 * 25 + 4)
    separators = [
        "\r\n",
        "\n    ",
        "\n# ",
        "\n// ",
        "\\n",
        "\\r\\n",
        '\\n" +\n  "',
        " \\\n  ",
    ]
    texts = [make_pem_block(lines, sep) for sep in separators] + [
        "token=" + sep.join(lines) for sep in separators
    ]
    assert reported(spark, texts) == [lines] * len(texts)


def test_detects_many_keys_in_one_document(spark):
    # The keys are synthetic test data.
    keys = [key(seed, 48) for seed in range(200)]
    assert reported(spark, ["\n".join(f"key {secret}" for secret in keys)]) == [keys]


def test_trailing_text_is_not_reported_as_part_of_key(spark):
    # The key and the placeholder are synthetic test data.
    lines = make_key_lines(3, 48 * 3)
    single_line_suffixes = [
        "Thanks",
        "    photosynthesis_rate_limiter(3)",
        '  "photosynthesis_rate_limiter": 3',
    ]
    multiline_suffixes = [
        "defaultAccessTokenProvider(config)",
        "name=value",
        "and so on",
        "\nThanks",
    ]
    texts = [f"Bearer {lines[0]}\n{suffix}" for suffix in single_line_suffixes]
    texts += ["\n".join(["Bearer", *lines, suffix]) for suffix in multiline_suffixes]
    assert reported(spark, [*texts, make_pem_block(["x" * 64] * 26)]) == [
        lines[:1]
    ] * 3 + [lines] * 4 + [[]]


def test_secret_matched_by_pattern_is_reported_once(spark):
    assert scan(spark, [f"{'x ' * 200_000}token={key(1)}"]) == [
        [("assign", 400_006, 400_038)]
    ]


def test_assignment_findings_include_variable_name(spark, tmp_path):
    # The credentials are synthetic test data.
    texts = [f'🙂 Token = "{"0af3" * 6}"', f"api_key:AKIA{'Z9' * 8} passwd=short", None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:35,hex:11:35", "assign:0:28,access:8:28", ""]
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_sample_scan_matches_reference_without_shuffle(spark, sample_dir):
    findings_df = secret_findings(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(findings_df)
    rows_by_id = {row.doc_id: row for row in findings_df.collect()}
    for doc_id, text, _ in read_stored_documents(sample_dir):
        spans, row = find_reference_spans(text, whole_matches=True), rows_by_id[doc_id]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
