import os

import duckdb
import pytest

from syncline.llm.joins import MAX_BROADCAST_SETTING


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Run DuckDB SQL against the sample corpus tables."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test twice: with broadcast joins for small lookup tables, and with shuffle joins for all of them."""
    if request.param == "shuffle":
        configure(MAX_BROADCAST_SETTING, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
