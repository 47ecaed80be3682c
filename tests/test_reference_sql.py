"""Every report that has reference SQL gives the same rows as DuckDB running that SQL."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duckdb_rows, rows_of
from wattline import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, data_root, scale, sql_file):
    data_dir = str(data_root / scale)
    sql = sql_file.read_text()
    names, expected = duckdb_rows(data_dir, sql)
    result = getattr(jobs, sql_file.stem)(spark, data_dir)
    assert result.columns == names
    ordered = "\nORDER BY" in sql and "LIMIT" not in sql.split("ORDER BY")[-1] or sql.rstrip().split("\n")[-1].startswith("LIMIT")
    assert_same_rows(rows_of(result.collect()), expected, ordered)
