"""Every catalog query against its DuckDB statement over the raw tables."""

import os

import duckdb
import pytest

from roomscope.plans import catalog
from roomscope.sources.tables import SCHEMAS

QUERIES = sorted(name[: -len("_SQL")].lower() for name in dir(catalog) if name.endswith("_SQL"))
SCALES = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.11g}")  # sums of doubles differ in the last digits with the order of rows
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, scale, name):
    folder, con = scale
    df = getattr(catalog, name)(spark, folder)
    result = con.execute(getattr(catalog, name.upper() + "_SQL"))
    assert df.columns == [d[0] for d in result.description]
    assert _sorted(df.collect()) == _sorted(result.fetchall())


REPORTS = ["city_price_report", "city_room_type_price_report", "city_nights_report", "city_revenue_report",
           "host_concentration_report"]


@pytest.mark.parametrize("name", REPORTS)
def test_written_reports_keep_exact_city_text(spark, data_root, name):
    # The largest sample has city variants that differ only by a trailing space.
    folder = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    df = getattr(catalog, name)(spark, folder)
    assert _sorted(df.collect()) == _sorted(con.execute(getattr(catalog, name.upper() + "_SQL")).fetchall())
