"""Every result that has a SQL definition equals it on the sample tables."""

import pytest

from compare import assert_same, duck
from marketlake.jobs import catalog
from marketlake.operators import reference_sql, reference_sql_names

# The bag join of lines with every stored copy of their user and product has
# about a billion rows on the sample tables; it is checked on small made-up
# tables in test_enriched.py instead.
ROW_LEVEL_BAG_JOIN = {"enriched_lines"}


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in ROW_LEVEL_BAG_JOIN])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job = catalog.JOBS[name]
    assert_same(job(spark, data_dir), duck(data_dir), reference_sql(name))
