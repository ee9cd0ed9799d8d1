"""Compare a job's result with that of its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a statement in an in-process DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-double columns first, so that floating-point error cannot change the order."""
    sort_keys = {
        name: column
        for name, column in zip(table.column_names, table.columns)
        if column.type != pa.float64()
    }
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in sort_keys
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        is_equal = (
            actual_column.is_null().to_numpy() & expected_column.is_null().to_numpy()
        )
        if actual_column.type == pa.float64():
            is_equal |= np.isclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
            )
        else:
            is_equal |= (
                pc.equal(actual_column, expected_column).fill_null(False).to_numpy()
            )
        mismatch_indices = np.flatnonzero(~is_equal)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows:\n"
            f"got      {actual.take(mismatch_indices[:2]).to_pylist()}\nexpected {expected.take(mismatch_indices[:2]).to_pylist()}"
        )
