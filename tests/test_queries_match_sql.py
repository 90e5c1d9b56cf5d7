"""Every query with a SQL equivalent returns the same result as that SQL on three captures."""

import pytest

from editpulse.plans.catalog import all_queries
from editpulse.plans.sql import equivalent_sql
from tests.comparing import assert_same_table, run_sql

STATEMENTS = equivalent_sql()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(
    side_by_side, sample_dir, awkward_dir, empty_dir, name
):
    def assert_matches_sql(spark, capture_dir):
        if capture_dir == awkward_dir:
            spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        expected = run_sql(capture_dir, STATEMENTS[name])
        assert (
            expected.num_rows or capture_dir == empty_dir
        ), f"nothing to compare in {capture_dir}"
        assert_same_table(all_queries()[name](spark, capture_dir).toArrow(), expected)
        assert not spark.streams.active

    side_by_side(assert_matches_sql, [sample_dir, awkward_dir, empty_dir])
