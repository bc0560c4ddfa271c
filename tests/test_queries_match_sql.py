"""Every query with a reference SQL statement must return the same rows as that statement."""

import inspect

import pytest

from ratingflow.commands import get_available_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_available_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_and_edge_case_rows(
    spark, configure, odd_dir, name
):
    # Some edge-case rows fall in this zone's spring DST gap; results must not depend on the session time zone.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
