"""Test helpers for building small input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from playatlas.plans.shared_sql import APP_TAGS
from playatlas.sources import schemas

TIMESTAMP_TYPE = pa.timestamp("us")
AUTHOR_COUNTS = (
    "num_games_owned",
    "num_reviews",
    "playtime_forever",
    "playtime_last_two_weeks",
    "playtime_at_review",
)
FLAGS = (
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
    "primarily_steam_deck",
)
LANDED_FILE = {"file_name": pa.string(), "body": pa.string()}

COLUMNS = {
    "apps": {
        "appid": pa.int64(),
        "name": pa.string(),
        "reviews": pa.struct(
            dict.fromkeys(
                ("total_reviews", "percent_positive", "review_score"), pa.int32()
            )
        ),
        "release_date": TIMESTAMP_TYPE,
        "tagids": pa.list_(pa.struct({"tagid": pa.int64(), "weight": pa.int32()})),
        "publishers": pa.list_(pa.string()),
        "developers": pa.list_(pa.string()),
        "price": pa.decimal128(12, 2),
    },
    "store_tags": {"tagid": pa.int64(), "tagname": pa.string()},
    "reviews": {
        "recommendationid": pa.int64(),
        "appid": pa.int64(),
        "author": pa.struct(
            {
                "steamid": pa.int64(),
                **dict.fromkeys(AUTHOR_COUNTS, pa.int32()),
                "last_played": TIMESTAMP_TYPE,
            }
        ),
        "review": pa.string(),
        "timestamp_created": TIMESTAMP_TYPE,
        "timestamp_updated": TIMESTAMP_TYPE,
        "voted_up": pa.bool_(),
        "votes_funny": pa.int64(),
        "weighted_vote_score": pa.decimal128(38, 20),
        "comment_count": pa.int32(),
        **dict.fromkeys(FLAGS, pa.bool_()),
    },
    "tag_filters": {
        "filter_id": pa.int64(),
        "subtitle": pa.string(),
        "whitelist": pa.list_(pa.int64()),
        "blacklist": pa.list_(pa.int64()),
    },
    "app_list": {
        "line_no": pa.int64(),
        "appid": pa.int64(),
        "name": pa.string(),
        "last_modified": pa.int64(),
        "price_change_number": pa.int64(),
    },
    "app_list_pages": {"page_no": pa.int64(), "payload": pa.string()},
    "review_pages": {
        "appid": pa.int64(),
        "page_no": pa.int32(),
        "sent_cursor": pa.string(),
        "fetched_at": TIMESTAMP_TYPE,
        "payload": pa.string(),
    },
    "tag_list_files": LANDED_FILE,
    "store_item_files": LANDED_FILE,
    "review_files": LANDED_FILE,
}


def write_tables(folder, **tables):
    """Append the given rows to each named table as one Parquet file. Missing columns are written as null."""
    for table_name, rows in tables.items():
        table_path = Path(folder, f"{table_name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(table_path.iterdir())):04d}.parquet"
        # Spark ignores files with a leading underscore, so a running stream never reads a partially written file.
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name])),
            table_path / "_arriving",
        )
        (table_path / "_arriving").rename(table_path / file_name)
    return str(folder)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(list(rows), schemas.TABLES[table_name])


def landed(files):
    """Build landing table rows from a mapping of file names to contents."""
    return [{"file_name": name, "body": body} for name, body in files.items()]


def make_reviews(pairs):
    """Build one review for each ``(steamid, appid)`` pair."""
    return [
        {"recommendationid": review_id, "appid": appid, "author": {"steamid": steamid}}
        for review_id, (steamid, appid) in enumerate(pairs, 1)
    ]


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in COLUMNS:
            table_path = Path(data_dir, f"{table_name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def sql_tuples(data_dir, query):
    return list(
        zip(*(column.to_pylist() for column in run_sql(data_dir, query).columns))
    )


def tag_matrix(data_dir):
    """Return an appid-to-row-index mapping and a matrix of L2-normalized tag vectors, with rows ordered by appid."""
    app_tags = run_sql(data_dir, f"WITH {APP_TAGS} FROM app_tags WHERE weight > 0")
    (appids, rows), (tagids, columns) = (
        np.unique(app_tags[name], return_inverse=True) for name in ("appid", "tagid")
    )
    matrix = np.zeros((len(appids), len(tagids)))
    matrix[rows, columns] = app_tags["weight"]
    row_by_appid = {appid: row for row, appid in enumerate(appids.tolist())}
    return row_by_appid, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _row_sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _type_name(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_type_name(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return [(field.name, _type_name(field.type)) for field in arrow_type]
    return str(arrow_type)


def assert_matches_sql(result_df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the query result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_row_sort_key),
        sorted(expected.to_pylist(), key=_row_sort_key),
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} instead of {expected_row}"
