import hashlib
import random
import re
from dataclasses import replace

from editpulse.llm import queries
from editpulse.llm.secret_scan import (
    BASE_RULES,
    BlobLedger,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    edge_case_rows,
    read_stored_rows,
    table,
    with_clashing_columns,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "🙂é",
    "AKIA",
    HEX,
    ACCESS,
]

ASSIGNMENT_PATTERN = r"""(?ia:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]

HISTORY_SCHEMA = "path string, revision int, text string"
REVISION_OPTIONS = {"place_columns": ["path", "revision"]}


def base_spans(text, group=1):
    spans = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_spans_match_reference_regexes_on_edge_case_and_fuzzed_texts(spark):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(100, 500)
    ]
    rows += [
        (10, f"token=secret: {HEX}"),
        (11, f"é {HEX}" * 5000),
        *[(12, HEX), (None, HEX)] * 2,
    ]
    findings = scan_secrets(with_clashing_columns(table(spark, rows)), rules=BASE_RULES)
    expected = [(doc_id, base_spans(text)) for doc_id, text in rows]
    assert sorted(collect_rows(findings), key=str) == sorted(expected, key=str)


def test_detects_standard_credential_formats(spark):
    key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    cases = [
        ("private_key", "", key, ""),
        ("web_token", "id ", "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0x.bm90IHNpZ25lZA", " end"),
        ("bearer", "Authorization: Bearer ", "made-up.made-up.made-up", "\n"),
        ("url_password", "db://me:", "made-up", "@host.example/"),
    ]
    rows = [(doc_id, "".join(case[1:])) for doc_id, case in enumerate(cases)]
    findings = dict(collect_rows(scan_secrets(table(spark, rows))))
    for doc_id, (kind, prefix, secret, _) in enumerate(cases):
        assert findings[doc_id] == [
            {"kind": kind, "start": len(prefix), "end": len(prefix + secret)}
        ]


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))

    def scan(history, rules=BASE_RULES):
        findings = scan_secrets(
            table(spark, history, HISTORY_SCHEMA),
            ledger.path,
            rules,
            **REVISION_OPTIONS,
        )
        flagged = {
            (path, revision)
            for path, revision, spans in collect_rows(findings)
            if spans
        }
        return flagged, sum(len(entry[1]) for entry in collect_rows(ledger.entries()))

    history = [("a", 1, HEX), ("a", 2, "clean"), ("copy of a", 1, HEX)]
    leaks = {("a", 1), ("copy of a", 1)}
    assert scan(history) == (leaks, 2 * 3)

    history += [("b", 1, HEX), ("b", 2, ACCESS)]
    assert scan(history) == (leaks | {("b", 1), ("b", 2)}, 3 * 3)

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32)]
    assert scan(history, stricter_rules) == ({("b", 2)}, 3 * 4)
    assert scan(history[:3]) == (leaks, 3 * 4)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    unmasked = f'🙂 token = "x{HEX}y" and {ACCESS}'
    masked = '🙂 token = "[SECRET]" and [SECRET]'
    rows = edge_case_rows() + [(20, unmasked), (20, unmasked), (None, f"{HEX}!")]
    schema = "doc_id long, text string, n_chars long"
    docs = with_clashing_columns(table(spark, [(*row, None) for row in rows], schema))
    expected = [(*row, None) for row in edge_case_rows()]
    expected += [(20, masked, len(masked))] * 2 + [(None, "[SECRET]!", 9)]
    redacted = redact_secrets(docs, length_column="n_chars")
    assert redacted.columns == docs.columns
    assert_same_rows(redacted, [(*row, *CLASHING_NAMES) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(table(spark, [])).count() == 0


def test_query_span_counts_and_hashes_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = base_spans(text, group=0)
        counts = (
            sum(span["kind"] == kind for span in spans)
            for kind, _, _ in REFERENCE_RULES
        )
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)


def test_query_reports_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    cases = [
        (f'🙂 Token = "{HEX}"', (1, 0, 1), "assign:2:27,hex:11:27"),
        (f"apikey:{ACCESS}", (1, 1, 0), "assign:0:27,access:7:27"),
        ("password = made-up-one passwd=made-up-four", (1, 0, 0), "assign:23:42"),
        (None, (0, 0, 0), ""),
    ]
    docs = table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for doc_id, (_, counts, serialized) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
