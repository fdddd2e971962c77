import pytest

from shelfrank.llm import jobs, jobs_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement", "tables"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS, "shop"),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, "corpus"),
        (jobs.cross_site_lines, jobs_sql.TEXTS_WITHOUT_SHARED_LINES, "corpus"),
    ],
    ids=["nearest_embeddings", "near_duplicate_groups", "cross_site_lines"],
)
def test_job_matches_reference_sql(spark, request, job, statement, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
