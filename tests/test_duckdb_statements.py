"""Reports against DuckDB statements of the same results."""

import duckdb
import pytest

from tidelake import jobs
from tidelake.plans.duckdb_statements import ORACLES


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_matches_duckdb_statement(spark, request, name, which):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    for name_ in ("request_logs", "change_records", "launches"):
        con.execute(f"CREATE VIEW {name_} AS SELECT * FROM read_parquet('{tables}/{name_}.parquet')")
    expected = con.execute(ORACLES[name]).fetchall()
    got = getattr(jobs, name)(spark, tables).collect()
    assert _norm(got) == _norm(expected)
