import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def supplied(medium_source):
    """Return a function that reads selected columns of a sample table as tuples."""

    def read_columns(table_name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{medium_source}/{table_name}.parquet")
        return list(zip(*(table[column].to_pylist() for column in columns)))

    return read_columns
