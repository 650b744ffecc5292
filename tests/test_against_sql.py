"""Compare every query that has an exact result with its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse import crosscheck
from tillhouse.catalog import QUERIES

MAX_CONCURRENCY = 6

# SQL can't reproduce generated keys, timestamps or schema metadata. Maps query -> (reference SQL, excluded columns).
PARTIAL_SQL_CASES = {
    "load_dim_supplier": ("merged_suppliers", ["supplier_key", "dw_insert_datetime"]),
    "load_dim_product": ("merged_products", ["product_key", "dw_insert_datetime"]),
    "load_dim_store": ("merged_stores", ["store_key", "dw_insert_datetime"]),
    "load_fact_sales": ("inserted_sales", ["sale_key", "dw_insert_datetime"]),
    "apply_sale_corrections": ("correcting_entries", ["sale_key", "sale_id"]),
    "stream_load_fact_sales": ("streamed_sales", ["sale_key"]),
    "stream_product_upsert": ("upserted_products", ["product_key"]),
    "data_dictionary": (
        "column_ranges",
        ["data_type", "role", "required", "max_length"],
    ),
}
SQL_CASES = {
    name: (name, []) for name in QUERIES if name in crosscheck.names()
} | PARTIAL_SQL_CASES


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, list[Future]]]:
    """Run comparisons for the selected queries concurrently, each in its own session to isolate temp views."""

    def compare(name: str, data_dir: str) -> None:
        sql_name, excluded_columns = SQL_CASES[name]
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir),
            sql_name,
            data_dir,
            excluded_columns,
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    pool = ThreadPoolExecutor(MAX_CONCURRENCY)
    yield {
        name: [pool.submit(compare, name, data_dir) for data_dir in data_dirs]
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_reference_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()
