import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import guesses, jobs, secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    with_extra_columns,
    write_documents,
)
from tests.support import index_by_key, collect_rows

# All credentials in this file are fake test values.
HEX_SECRET = "0123abcd" * 2
ACCESS_KEY = "AKIA" + "TEST0" * 3
EXPECTED_FINDINGS = {
    f'😀 TOKEN = "{HEX_SECRET}" é': ["assign", "hex"],
    f"ApiKey:{ACCESS_KEY}": ["assign", "access"],
    f"AKIA12 {HEX_SECRET[1:]} {HEX_SECRET.upper()} toKen=aaaaaaaaaaaa": [],
    "token=token = aaaaaaaaaaaaaaa": [],
    "db_pwd = k9#Tq2!xZ;": ["password"],
    "'passphrase' => 'gruff olive 9 tandem'": ["password"],
    "Her password is Vx7$qq!Lm2. Keep it.": ["password"],
    "run --password Vx7$qq!Lm2 now": ["password"],
    "postgres://app:Zt4!mWq88x@db.example/prod": ["password"],
    "Authorization: Bearer xK3v9Qm2Zp7Lw": ["password"],
    "pwd=changeme pwd=P@ssw0rd123 pwd=qwerty1999 pwd=xxxxxxxxxxxxxxxx pwd=01/02/2003": [],
    'pwd=${VAULT_DB_PW} pwd="{{ vault_pw }}" pwd=<jot-it-down> pwd=os.environ["PW"]': [],
    "The password is required.": [],
}

MODEL = guesses.GuessModel()


def find_base_spans(text: str) -> list[tuple[int, int, str, int]]:
    key_pattern = "|".join(
        re.sub("[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", name)
        for name in ("password", "passwd", "secret", "token", "api_?key")
    )
    assignments = re.finditer(
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    matches = {
        "assign": [match for match in assignments if len(match[2]) >= 12],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = (
        (m.start(), rank, kind, m.end())
        for rank, kind in enumerate(matches)
        for m in matches[kind]
    )
    return sorted(spans)


@pytest.mark.parametrize(("text", "kinds"), EXPECTED_FINDINGS.items())
def test_detects_expected_secret_kinds(text, kinds):
    assert [span.kind for span in secrets.find_spans(text, MODEL)] == kinds


def test_segmentation_recognizes_all_five_patterns():
    value = "Dr4gon" + "1987-05-23" + "zxcvbn" + "ababababab" + "#K"
    _, segments = MODEL.segment(value)
    assert [(s.pattern, value[s.start : s.end]) for s in segments] == [
        ("word", "Dr4gon"),
        ("date", "1987-05-23"),
        ("walk", "zxcvbn"),
        ("repeat", "ababababab"),
        ("bruteforce", "#K"),
    ]
    assert MODEL.segment("") == (0, [])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from("pass word KEY 2001 qwe r aa İ 9#".split()), max_size=5)
)
def test_segmentation_minimizes_cost(parts):
    value = "".join(parts)
    candidates = [*MODEL.candidates(value)]

    @cache
    def compute_min_cost(start: int) -> float:
        options = [(s.end, s.cost) for s in candidates if s.start == start]
        options += [(end, end - start) for end in range(start + 1, len(value) + 1)]
        costs = (
            cost + guesses.SEGMENT_BOUNDARY_COST + compute_min_cost(end)
            for end, cost in options
        )
        return min(costs, default=-guesses.SEGMENT_BOUNDARY_COST)

    cost, segments = MODEL.segment(value)
    assert cost == pytest.approx(max(compute_min_cost(0), 0))
    assert "".join(value[s.start : s.end] for s in segments) == value


def test_findings_match_brute_force(spark, tmp_path, corpus_rows):
    long_text = "é " * 200_000 + f"secret={HEX_SECRET * 2000}"
    rows = corpus_rows + make_document_rows(
        [*EXPECTED_FINDINGS, long_text], first_id=-100
    )
    findings = index_by_key(
        jobs.secret_findings(spark, write_documents(tmp_path, rows)), "doc_id"
    )
    assert len(findings) == len(rows)
    for row in rows:
        spans, actual = find_base_spans(row["text"] or ""), findings[row["doc_id"]]
        expected = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in actual["spans"].split(",") if s and not s.startswith("password")
        ] == expected
        for kind in secrets.BASE_KINDS:
            assert actual[f"n_{kind}"] == sum(span[2] == kind for span in spans)
        assert actual["n_password"] == EXPECTED_FINDINGS.get(row["text"], []).count(
            "password"
        )


def test_common_corpus_words_are_not_flagged_as_passwords(spark):
    texts = ["Wunderbarlich, wunderbarlich! k3y", "pwd: wunderbarlich", None]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    words = secrets.common_words(docs_df)
    assert words == ["wunderbarlich", "pwd"]
    assert [
        len(row["spans"]) for row in collect_rows(secrets.scan_secrets(docs_df))
    ] == [0, 1, 0]
    assert not any(
        row["spans"] for row in collect_rows(secrets.scan_secrets(docs_df, words))
    )


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    secret_text = (
        f'é token = "{HEX_SECRET}", {ACCESS_KEY}{HEX_SECRET} and pwd=k9#Tq2!xZ.'
    )
    rows = make_document_rows([secret_text, *EDGE_CASE_TEXTS]) * 2 + [
        {"text": HEX_SECRET}
    ]
    docs_df = with_extra_columns(make_documents_df(spark, rows), "spans")

    redacted_df = secrets.redact_secrets(docs_df)

    expected = 'é token = "[SECRET]", [SECRET] and pwd=[SECRET].'
    assert [row["text"] for row in collect_rows(redacted_df)] == [
        expected,
        *EDGE_CASE_TEXTS,
    ] * 2 + ["[SECRET]"]
    assert not any(
        row["spans"] for row in collect_rows(secrets.scan_secrets(redacted_df))
    )
    assert (
        collect_rows(
            secrets.scan_secrets(
                docs_df.limit(0), secrets.common_words(docs_df.limit(0))
            )
        )
        == []
    )
