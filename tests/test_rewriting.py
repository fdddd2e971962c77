"""Compare the JSON jobs with Python's strict JSON parsing on thousands of corrupted documents."""

import json
import re
from collections import Counter
from dataclasses import dataclass

import pytest

from shelfrank.operators.rewriting import PROMPT
from shelfrank.plans import explanations, rewriting
from shelfrank.sources.workspace import Inputs
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_json_lines,
    read_table,
    collect_rows,
    read_parquet_rows,
    write_tables,
)

TEXT_FIELDS = ("overview", "why_best_overall")


def parse_strict_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_typed_value(record, key: str, *types):
    value = record.get(key) if isinstance(record, dict) else None
    return value if type(value) in types else None


def validate_completion(completion: str | None) -> tuple[str | None, str]:
    if completion is None:
        return None, "missing"
    match = re.search(r"\{.*\}", completion, re.DOTALL)
    if not match:
        return None, "no_object"
    parsed = parse_strict_json_object(match[0])
    if parsed is None:
        return match[0], "malformed"
    texts = {get_typed_value(parsed, name, str) for name in TEXT_FIELDS}
    if None in texts:
        return match[0], "bad_fields"
    return match[0], "placeholder" if texts & {"", "..."} else "accepted"


@pytest.fixture(params=["shop", "messy_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def drafts(folder) -> dict[int, dict]:
    return index_by_key(read_table(folder, "report_drafts"), "report_id")


@pytest.fixture
def reports(drafts) -> dict[int, dict]:
    parsed = {
        key: parse_strict_json_object(draft["report_json"])
        for key, draft in drafts.items()
    }
    return {
        key: report
        for key, report in parsed.items()
        if all(
            get_typed_value(report, name, str) is not None
            for name in ("query", *TEXT_FIELDS)
        )
    }


@pytest.fixture
def rewrites(drafts, reports) -> dict[int, dict]:
    validated = {key: validate_completion(drafts[key]["completion"]) for key in reports}
    accepted = {
        key: span for key, (span, status) in validated.items() if status == "accepted"
    }
    return {key: json.loads(span) for key, span in accepted.items()}


def test_extracts_json_text_and_status_from_completions(spark, folder, drafts):
    result = index_by_key(rewriting.extract_json_object(spark, folder), "report_id")
    actual = {key: (row["json_text"], row["status"]) for key, row in result.items()}
    assert actual == {
        key: validate_completion(draft["completion"]) for key, draft in drafts.items()
    }
    assert len(Counter(status for _, status in actual.values())) == 6


def test_polish_preserves_fields_and_quarantines_invalid_drafts(
    spark, folder, drafts, reports, rewrites, tmp_path
):
    def get_added_fields(key: int) -> dict:
        texts = {
            f"{name}_polished": rewrites.get(key, reports[key])[name]
            for name in TEXT_FIELDS
        }
        return {"report_id": key, **texts, "polished": key in rewrites}

    result = index_by_key(
        rewriting.polish_reports(spark, folder, str(tmp_path)), "report_id"
    )
    assert result == {
        key: {"query": reports[key]["query"], **get_added_fields(key)}
        for key in reports
    }
    written = {
        line["report_id"]: line
        for line in read_json_lines(tmp_path / "polished_reports")
    }
    assert written == {
        key: report | get_added_fields(key) for key, report in reports.items()
    }
    rejected = {
        row["report_id"]: row for row in read_parquet_rows(tmp_path / "rejected_drafts")
    }
    assert rejected.keys() == drafts.keys() - reports.keys()
    for key, row in rejected.items():
        assert row["reason"] and row["report_json"] == drafts[key]["report_json"]


def test_prompts_include_draft_text_verbatim(spark, folder, reports):
    result = index_by_key(rewriting.rewrite_prompt(spark, folder), "report_id")
    assert result.keys() == reports.keys()
    for key, row in result.items():
        values = {name: reports[key][name] for name in ("query", *TEXT_FIELDS)}
        prompt = PROMPT.format(*values.values()).strip()
        assert row == {"report_id": key, **values, "prompt": prompt}


def test_fact_check_finds_new_numbers_and_method_names(
    spark, folder, reports, rewrites
):
    def extract_numbers(record: dict, *fields: str) -> set[str]:
        matches = (
            re.findall(r"[0-9]+(?:[.,][0-9]+)*", record[name]) for name in fields
        )
        return {number.replace(",", "") for group in matches for number in group}

    expected = []
    for key, rewrite in rewrites.items():
        new_numbers = sorted(
            extract_numbers(rewrite, *TEXT_FIELDS)
            - extract_numbers(reports[key], "query", *TEXT_FIELDS)
        )
        pattern = r"\b(als|semantic scores?|ai models?)\b"
        mentions_method = any(
            re.search(pattern, rewrite[name].lower()) for name in TEXT_FIELDS
        )
        passed = not new_numbers and not mentions_method
        expected.append(
            dict(
                report_id=key,
                new_numbers=new_numbers,
                names_method=mentions_method,
                passed=passed,
            )
        )
    assert_same_rows(
        collect_rows(rewriting.rewrite_fact_check(spark, folder)), expected
    )


def test_reports_flatten_to_typed_rows_with_roles(spark, folder, reports):
    def get_float(entry, name: str) -> float | None:
        value = get_typed_value(entry, name, int, float)
        return None if value is None else float(value)

    expected = []
    for key, report in reports.items():
        roles = [(name, report.get(name)) for name in ("best_overall", "best_value")]
        roles += sorted(
            (get_typed_value(report, "specialized_picks", dict) or {}).items()
        )
        for position, entry in enumerate(
            get_typed_value(report, "top_results", list) or [], 1
        ):
            asin = get_typed_value(entry, "parent_asin", str)
            matched_roles = [
                name
                for name, pick in roles
                if get_typed_value(pick, "parent_asin", str) == asin
            ]
            expected.append(
                {
                    "report_id": key,
                    "position": position,
                    "query": report["query"],
                    "parent_asin": asin,
                    "display_title": get_typed_value(entry, "display_title", str),
                    "final_score": get_float(entry, "final_score"),
                    "avg_rating": get_float(entry, "avg_rating"),
                    "review_count": get_typed_value(entry, "review_count", int),
                    "pick_role": (
                        matched_roles[0] if matched_roles and asin is not None else None
                    ),
                }
            )
    assert_same_rows(collect_rows(rewriting.read_reports(spark, folder)), expected)


@dataclass(frozen=True)
class EchoGenerator:
    """Fake language model that echoes odd-length prompts as JSON and refuses the rest."""

    batch_size: int = 4

    def load(self):
        def generate(prompt: str) -> str:
            return (
                json.dumps(dict.fromkeys(TEXT_FIELDS, prompt))
                if len(prompt) % 2
                else "No."
            )

        return lambda prompts: [generate(prompt) for prompt in prompts]


def test_custom_generator_overrides_stored_completions(spark, shop):
    prompts = index_by_key(rewriting.rewrite_prompt(spark, shop), "report_id")
    result = index_by_key(
        rewriting.polish_reports(spark, shop, generator=EchoGenerator()), "report_id"
    )
    assert result.keys() == prompts.keys()
    for key, row in result.items():
        is_echoed = len(prompts[key]["prompt"]) % 2 == 1
        assert row["polished"] == is_echoed
        assert (
            row["overview_polished"]
            == prompts[key]["prompt" if is_echoed else "overview"]
        )


def test_polish_with_stored_completions_matches_inline_generation(
    spark, small_shop, tmp_path
):
    rewriting.generate_completions(
        spark, small_shop, str(tmp_path), generator=EchoGenerator()
    )
    stored_inputs = Inputs(paths={"report_drafts": str(tmp_path / "report_drafts")})
    inline_df = rewriting.polish_reports(spark, small_shop, generator=EchoGenerator())
    assert_same_rows(
        collect_rows(rewriting.polish_reports(spark, stored_inputs)),
        collect_rows(inline_df),
    )


def test_written_reports_are_read_as_drafts(spark, small_shop, tmp_path):
    summaries = index_by_key(
        explanations.explain_results(spark, small_shop, str(tmp_path)), "request_id"
    )
    jsonl_inputs = Inputs(paths={"report_drafts": str(tmp_path / "reports")})
    best_overall_df = rewriting.read_reports(spark, jsonl_inputs).filter(
        "pick_role = 'best_overall'"
    )
    assert {row.report_id: row.parent_asin for row in best_overall_df.collect()} == {
        key: summary["best_overall"] for key, summary in summaries.items()
    }

    report = read_json_lines(tmp_path / "reports")[0]
    del report["request_id"]
    (tmp_path / "one.json").write_text(json.dumps(report, indent=2))
    multiline_inputs = Inputs(paths={"report_drafts": str(tmp_path / "one.json")})
    (polished,) = collect_rows(rewriting.polish_reports(spark, multiline_inputs))
    assert (
        polished["overview_polished"] == report["overview"] and not polished["polished"]
    )


@pytest.mark.parametrize(
    "extra",
    [
        '{"polished": [4.0, 1e400, null]}',
        r'"polished\", {["',
        "null",
        '{"k": 1, "k": 2}',
    ],
)
def test_polish_rerun_overwrites_only_polished_fields(spark, tmp_path, extra):
    original_fields = (
        f'"extra": {extra}, "report_id": "R-7", "query": "polished", "overview": "o"'
    )
    stale_fields = r'"polishe\u0064": false, "overview_polished": "old"'
    report = f'{{{original_fields}, {stale_fields},\n "why_best_overall": "w"}}'
    completion = json.dumps(dict.fromkeys(TEXT_FIELDS, "new"))
    draft = {"report_id": 3, "report_json": report, "completion": completion}
    data_dir = write_tables(tmp_path, report_drafts=[draft])

    (row,) = collect_rows(rewriting.polish_reports(spark, data_dir, data_dir))

    assert list(row.values()) == [3, "polished", "new", "new", True]
    polished_fields = (
        '"overview_polished":"new","why_best_overall_polished":"new","polished":true'
    )
    written = "".join(
        shard.read_text() for shard in tmp_path.glob("polished_reports/part-*")
    )
    assert (
        written == f'{{{original_fields}, "why_best_overall": "w",{polished_fields}}}\n'
    )
