"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from labelflow.llm import queries
from labelflow.llm.personal_data import find_personal_data
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ID_ROWS, EDGE_CASE_TEXT_ROWS, make_documents_df
from tests.support import assert_rows, read_rows

REDACTION_CASES = {
    "🙂 mail jo.b+x@mail.example.com.": "🙂 mail <email>.",
    "from 10.0.0.255, not 10.0.0.256": "from <ip>, not 10.0.0.256",
    "4111 1111-1111 1111 or 4111111111111112": "<card> or 4111111111111112",
    "call +1 (555) 555-0100 (home), not +1 555": "call <phone> (home), not +1 555",
    "root@10.0.0.1 x": "<email> x",
    "Tel: (020) 7946 0000. Hotel 12345678": "Tel: <national_phone>. Hotel 12345678",
    "IBAN GB82 WEST 1234 5698 7654 32, ok": "IBAN <iban>, ok",
    "iban: GB83WEST12345698765432": "iban: GB83WEST12345698765432",
    "Account number is 00123456; account 12": "Account number is <account>; account 12",
    "SSN 123-45-6789, ssn 000-45-6789": "SSN <ssn>, ssn 000-45-6789",
    "ftp://ann:pw@host/ and https://host:80/": "ftp://<login>@host/ and https://host:80/",
    "at 12b Old Mill Road, on the Road": "at <address>, on the Road",
    "at 12 Old Mill St. in town, 3 Stars": "at <address>. in town, 3 Stars",
    "IBAN GB82 WEST 1234 5698 7654 32 Thanks": "IBAN <iban> Thanks",
    "IBAN GB82WEST12345698765432 BIC WESTGB22": "IBAN <iban> BIC WESTGB22",
    "iban gb82west12345698765432 ok": "iban <iban> ok",
    "Social security number 123-45-6789": "Social security number <ssn>",
    '{"phone_number": "020 7946 0000"}': '{"phone_number": "<national_phone>"}',
    "Tel:\n020 7946 0000": "Tel:\n<national_phone>",
    "jo [at] example [dot] com, see (at) noon": "<spelled_email>, see (at) noon",
    "[2001:db8::ff00:42:8329]:80 and fe80::1: up": "[<ipv6>]:80 and <ipv6>: up",
    "x[1::2] std::bad cafe::bad 12:30:45 2024:01": "x[1::2] std::bad cafe::bad 12:30:45 2024:01",
    'ACCESS_TOKEN = "made0up0for0tests"': 'ACCESS_TOKEN = "<secret>"',
    "Bearer made0up.0for0tests ok": "Bearer <secret> ok",
    "password: required, token = tokens[10]": "password: required, token = tokens[10]",
}

TEXT_FRAGMENTS = [
    *"@@..++--  ()aZ_%é\n٣0159",
    "255",
    "256",
    "007",
    "1.2",
    "1.2.3.4",
    "a@b.c",
    "+49 30",
    "4111111111111111",
    "4111 1111",
]


def test_detects_validates_and_redacts_each_pii_type(spark):
    result = find_personal_data(make_documents_df(spark, enumerate(REDACTION_CASES)))
    assert_rows(
        result.select("doc_id", "redacted"), enumerate(REDACTION_CASES.values())
    )


def test_anchor_expansion_matches_reference_patterns(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(20_000)
    ]
    texts += [
        "0" * 5000 + ".1.1.1",
        "1." * 5000,
        "+1" + " " * 5000,
        "a" * 5000 + "@" * 5000,
    ]
    texts += ["a:" * 50_000, "a:::" * 50_000, "token=" * 50_000, "x(at)" * 50_000]
    for row in (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .toArrow()
        .to_pylist()
    ):
        base_spans = [
            tuple(s.values()) for s in row["spans"] if s["kind"] in plain.PII_RULES
        ]
        assert base_spans == plain.find_pii(texts[row["doc_id"]]), texts[row["doc_id"]]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS], []], ids=["odd", "empty"]
)
def test_rows_without_pii_are_not_redacted(spark, rows):
    assert_rows(
        find_personal_data(make_documents_df(spark, rows)),
        [(doc_id, [], text or "") for doc_id, text in rows],
    )


def test_personal_data_spans_query_matches_reference(spark, data_dir):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc_id, text, **_):
        spans = plain.find_pii(text)
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer('(?i)token = "(.*?)"', text)
        ]
        counts = (sum(span[0] == kind for span in spans) for kind in plain.PII_RULES)
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        return doc_id, *counts, digest, serialize_spans(spans + secrets)

    rows = [build_expected_row(**row) for row in read_rows(data_dir, "documents")]
    assert_rows(queries.personal_data_spans(spark, data_dir), rows)
