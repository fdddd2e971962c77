"""DuckDB reference query for the search-to-report pipeline, excluding free-text fields."""

from shelfrank.plans.explanations_sql import REPORT_FACTS
from shelfrank.plans.ranking_sql import PERSONALIZED_RESULTS, enrich_ranking

SEARCH_REPORT_FACTS = f"""
WITH archived_results AS MATERIALIZED (
    SELECT results.*, query, NULL::VARCHAR AS price_bucket
    FROM ({enrich_ranking(PERSONALIZED_RESULTS)}) results JOIN search_requests USING (request_id)
)
{REPORT_FACTS}"""
