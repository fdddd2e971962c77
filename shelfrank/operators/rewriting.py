"""Rewrite report text with a language model and validate the output.

A draft is a row of ``report_id`` and ``report_json``; ``completion`` holds the raw model response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from shelfrank.functions import strict_json, text
from shelfrank.functions.labels import first_matching_case
from shelfrank.functions.narrative import fill_template
from shelfrank.models.batching import TextModel, apply_model
from shelfrank.operators.columns import compute_once
from shelfrank.operators.picks import BEST_OVERALL, BEST_VALUE
from shelfrank.operators.screening import RowValidator

TEXT_FIELDS = ("overview", "why_best_overall")
DRAFT_FIELDS = ("query", *TEXT_FIELDS)
POLISHED_TEXT_FIELDS = tuple(f"{name}_polished" for name in TEXT_FIELDS)

# The placeholders take the query and the two draft texts. The output format is described without
# an example, because small models copy the example instead of filling it in.
PROMPT = """\
Edit two passages of an online shop's buying guide so that they sound natural to a shopper.
Keep their meaning. Add no facts: every product, feature, number and price must come from the \
passages. Name no ranking methods, scores or models.

The shopper searched for: {}

Passage "overview":
{}

Passage "why_best_overall":
{}

Answer with JSON only: one object with the keys "overview" and "why_best_overall", each holding \
your rewrite of that passage."""

# Terms that would expose ranking internals if they appeared in a rewrite.
METHOD_TERMS = ("als", "semantic score", "semantic scores", "ai model", "ai models")

_PLACEHOLDERS = ("", "...")
_DRAFTS_PER_TASK = 2_000

_DRAFT_VALIDATOR = RowValidator(
    missing=lambda: col("report_json").isNotNull(),
    not_one_json_object=lambda: col("_report").isNotNull(),
    no_query=lambda: col("query").isNotNull(),
    no_overview=lambda: col("overview").isNotNull(),
    no_why_best_overall=lambda: col("why_best_overall").isNotNull(),
)


def _parse_drafts(drafts: DataFrame, *extra_fields: str) -> DataFrame:
    nodes = drafts.withColumn("_node", strict_json.parse_object(col("report_json")))
    report = strict_json.get_fields(col("_node"), *DRAFT_FIELDS, *extra_fields)
    text_cols = {
        name: strict_json.as_string(col("_report")[name]) for name in DRAFT_FIELDS
    }
    return compute_once(nodes, _report=report).drop("_node").withColumns(text_cols)


def get_valid_drafts(drafts: DataFrame) -> DataFrame:
    """Return drafts that are one strict JSON object with all ``DRAFT_FIELDS``, added as columns."""
    return _DRAFT_VALIDATOR.passed(_parse_drafts(drafts)).drop("_report")


def get_invalid_drafts(drafts: DataFrame) -> DataFrame:
    """Return drafts that fail validation, with their raw text and a rejection ``reason``."""
    return _DRAFT_VALIDATOR.rejected(_parse_drafts(drafts)).select(
        *drafts.columns, "reason"
    )


def with_prompt(valid: DataFrame, template: str = PROMPT) -> DataFrame:
    """Add ``prompt``, filling the template's three ``{}`` with the query and both texts verbatim."""
    return valid.withColumn("prompt", fill_template(template, *map(col, DRAFT_FIELDS)))


def with_completion(
    valid: DataFrame, generator: TextModel, template: str = PROMPT
) -> DataFrame:
    """Overwrite ``completion`` with the generator's response to each draft's prompt.

    Generation is slow, so partitions are kept small to make failed tasks cheap to retry.
    """
    num_drafts = valid.count()
    cores = valid.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(cores, num_drafts // generator.batch_size),
        num_drafts // _DRAFTS_PER_TASK,
    )
    completion = apply_model(generator, col("prompt"), StringType())
    prompts = with_prompt(valid.repartition(num_tasks, "report_id"), template)
    return prompts.withColumn("completion", completion).drop("prompt")


def parse_completions(drafts: DataFrame) -> DataFrame:
    """Parse each completion into ``json_text``, a ``rewrite`` struct and a validation ``status``."""
    spans = drafts.withColumn("json_text", strict_json.object_span(col("completion")))
    nodes = spans.withColumn("_node", strict_json.parse_object(col("json_text")))
    parsed = compute_once(
        nodes, _answer=strict_json.get_fields(col("_node"), *TEXT_FIELDS)
    )
    text_cols = {
        name: strict_json.as_string(col("_answer")[name]) for name in TEXT_FIELDS
    }
    failures = [
        (col("completion").isNull(), "missing"),
        (col("json_text").isNull(), "no_object"),
        (col("_answer").isNull(), "malformed"),
        *((value.isNull(), "bad_fields") for value in text_cols.values()),
        *((value.isin(*_PLACEHOLDERS), "placeholder") for value in text_cols.values()),
    ]
    rewrite = struct(*(value.alias(name) for name, value in text_cols.items()))
    output_cols = {
        "rewrite": rewrite,
        "status": first_matching_case(failures, "accepted"),
    }
    return parsed.withColumns(output_cols).drop("_node", "_answer")


def with_polished_texts(valid: DataFrame) -> DataFrame:
    """Add ``POLISHED_TEXT_FIELDS`` from an accepted rewrite, falling back to both draft texts."""
    is_accepted = col("status") == "accepted"
    polished_cols = {
        polished_name: when(is_accepted, col("rewrite")[name]).otherwise(col(name))
        for name, polished_name in zip(TEXT_FIELDS, POLISHED_TEXT_FIELDS)
    }
    polished = parse_completions(valid).withColumns(
        {**polished_cols, "polished": is_accepted}
    )
    return polished.drop("json_text", "rewrite", "status")


def serialize_polished_reports(polished: DataFrame) -> DataFrame:
    """Serialize each original report as a JSON line, adding polished fields and its ID if absent."""
    added_fields = (*POLISHED_TEXT_FIELDS, "polished")
    json_line = strict_json.with_members(
        col("report_json"), added_fields, if_absent="report_id"
    )
    return polished.select(json_line.alias("value"))


def fact_check(polished: DataFrame) -> DataFrame:
    """Check accepted rewrites for hallucinated numbers and mentions of ranking methods."""

    def get_numbers(fields: tuple[str, ...]) -> Column:
        return concat(*(text.extract_numbers(col(name)) for name in fields))

    new_numbers = sort_array(
        array_except(get_numbers(POLISHED_TEXT_FIELDS), get_numbers(DRAFT_FIELDS))
    )
    combined_text = lower(concat_ws("\n", *POLISHED_TEXT_FIELDS))
    checks = polished.filter("polished").select(
        "report_id",
        new_numbers.alias("new_numbers"),
        text.has_whole_word(combined_text, METHOD_TERMS).alias("names_method"),
    )
    return checks.withColumn(
        "passed", (size("new_numbers") == 0) & ~col("names_method")
    )


def explode_report_results(drafts: DataFrame) -> DataFrame:
    """Explode each valid report's ``top_results`` into one row per entry, with its ``pick_role``."""

    def build_role(name: Column, entry: Column) -> Column:
        product = strict_json.as_string(
            strict_json.get_fields(entry, "parent_asin")["parent_asin"]
        )
        return struct(name.alias("name"), product.alias("product"))

    parsers = {
        "parent_asin": strict_json.as_string,
        "display_title": strict_json.as_string,
        "final_score": strict_json.as_number,
        "avg_rating": strict_json.as_number,
        "review_count": strict_json.as_integer,
    }
    report = col("_report")
    best_roles = array(
        *(build_role(lit(name), report[name]) for name in (BEST_OVERALL, BEST_VALUE))
    )
    specialized_roles = transform(
        sort_array(strict_json.deduplicate_members(col("_slots"))),
        lambda slot: build_role(slot["key"], slot["value"]),
    )
    entries = posexplode(strict_json.elements(report["top_results"]))
    matching_roles = F.filter(
        "_roles", lambda role: role["product"] == col("parent_asin")
    )
    parsed = _parse_drafts(
        drafts, BEST_OVERALL, BEST_VALUE, "specialized_picks", "top_results"
    )
    return (
        _DRAFT_VALIDATOR.passed(parsed)
        .withColumn("_slots", strict_json.get_members(report["specialized_picks"]))
        .withColumn("_roles", concat(best_roles, coalesce(specialized_roles, array())))
        .select("report_id", "query", "_roles", entries)
        .withColumn("_entry", strict_json.get_fields(col("col"), *parsers))
        .withColumns(
            {name: parse(col("_entry")[name]) for name, parse in parsers.items()}
        )
        .select(
            "report_id",
            (col("pos") + 1).alias("position"),
            "query",
            *parsers,
            get(matching_roles, 0)["name"].alias("pick_role"),
        )
    )
