"""All credentials in this module are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.queries import secret_summary
from barsmith.llm.secrets import find_secrets, redact_secrets, scan_secrets
from tests.llm.samples import documents, prose, read_table_rows, with_extra_columns
from tests.tables import collect_sorted_rows

FAKE_SECRET = "n0t!a-Real#1"


def find_fixed_format_secrets(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(findings, key=lambda secret: secret[1])


def values(text: str) -> list[str]:
    return [text[secret.start : secret.end] for secret in find_secrets(text)]


@pytest.mark.parametrize(
    "source",
    [
        'db_pwd = "{}"',
        "const clientSecret: string = '{}';",
        "privateKey := `{}`",
        '{{"user": "me", "passphrase": "{}"}}',
        "auth:\n  pass: {}\n",
        "export SIGNING_KEY={}",
        "config['accessKey'] = b'{}'",
        "'credentials' => '{}',",
        "run --db-pass={} --fast",
        'setenv("APP_KEY", "{}")',
        '#define WIFI_PASS "{}"',
        "<login><pwd>{}</pwd></login>",
        '<add key="MasterKey" value="{}" />',
        'connection = "Server=db;Pwd={};Port=1"',
        'harmless = "{}"\nalias = harmless\nself.pwd = alias',
        "PART={}\nDB_PASS=${{PART}}",
    ],
)
def test_detects_literal_assigned_to_sensitive_name(source):
    assert values(source.format(FAKE_SECRET)) == [FAKE_SECRET]


def test_detects_all_parts_of_constant_folded_secret():
    source = 'a = "n0t"\nb = a + "-Re"\nunused = "zzz9"\npwd = f"{b}al" "#1"'
    assert values(source) == ["n0t", "-Re", "al", "#1"]
    assert {secret.name for secret in find_secrets(source)} == {"pwd"}


@pytest.mark.parametrize(
    "source",
    [
        f'colour = "{FAKE_SECRET}"',
        f'a = "{FAKE_SECRET}"\na = read()\npwd = a',
        f'if pwd == "{FAKE_SECRET}": pass',
        f'public_key = "{FAKE_SECRET}"; password_file = "/etc/x1/y"',
        'pwd = os.environ["PWD_2"]',
        'pwd = "<your password>"; pass = "${FROM_VAULT}"; pw = "********"',
        "The secret: nobody knows. Mountain pass: closed. Key: results",
        'pwd = "Enter it again"',
    ],
)
def test_ignores_non_secret_assignments(source):
    assert values(source) == []


@pytest.mark.parametrize(
    "source",
    [
        'a = "xy"\n' + "a = a + a\n" * 200,
        "a=" * 200_000,
        'a="' * 100_000,
        "-" * 10**6 + ":",
    ],
)
def test_adversarial_input_uses_bounded_time_and_memory(source):
    assert values(source) == []


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "toKen",
                "api_key",
                "=",
                ":",
                " ",
                '"',
                "AKIA",
                "X1" * 6,
                "0a" * 8,
                "😀",
            ]
        )
    )
)
def test_always_detects_fixed_format_secrets(fragments):
    text = "".join(fragments)
    assert [
        secret[:3] for secret in find_secrets(text) if secret.kind != "literal"
    ] == find_fixed_format_secrets(text)


def test_scans_and_redacts_edge_case_rows(spark):
    secret_text = f'😀 token = "{"0a" * 20}" pwd={FAKE_SECRET}'
    long_text = prose(200_000, 1)
    redacted_text = '😀 token = "[REDACTED]" pwd=[REDACTED]'
    rows = [
        (None, secret_text),
        (1, None),
        (2, ""),
        (3, redacted_text),
        (3, redacted_text),
        (4, f"{long_text} {secret_text}"),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "secrets")
    assert [
        len(kinds)
        for _, kinds in collect_sorted_rows(
            scan_secrets(docs_df), "doc_id", "secrets.kind"
        )
    ] == [3, 0, 0, 0, 0, 3]
    assert collect_sorted_rows(redact_secrets(docs_df), "doc_id", "text") == [
        (None, redacted_text),
        *rows[1:5],
        (4, f"{long_text} {redacted_text}"),
    ]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_job_matches_reference_regexes(spark, market):
    expected = []
    for doc_id, text in sorted(read_table_rows(market, "documents", "doc_id", "text")):
        findings = find_fixed_format_secrets(text, group=0)
        spans = ",".join(":".join(map(str, secret)) for secret in findings)
        counts = [
            sum(secret[0] == kind for secret in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert collect_sorted_rows(secret_summary(spark, market)) == expected


def test_job_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [
        f'😀 Token = "{"0a" * 16}"',
        f"AKIA{'X1' * 6}TOKEN=abcdefgh",
        "secret=short",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = ["assign:2:43,hex:11:43", "access:0:21,assign:16:30", "", ""]
    assert collect_sorted_rows(
        secret_summary(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(expected_spans)
    ]
