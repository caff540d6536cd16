import math

import duckdb

TABLES = [
    "towns", "listings", "applicants", "chip_tests", "digit_images", "photo_pixels", "plane_points", "text_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, (list, tuple)) else v) for v in row)


def assert_rows_close(actual, expected, rel=1e-9, abs_tol=1e-9):
    actual = sorted((tuple(r) for r in actual), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            _close(x, y, rel, abs_tol)


def _close(x, y, rel, abs_tol):
    if x is None or y is None:
        assert x is None and y is None, (x, y)
    elif isinstance(x, (list, tuple)):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            _close(u, v, rel, abs_tol)
    elif isinstance(x, float) or isinstance(y, float):
        if math.isnan(float(x)):
            assert math.isnan(float(y))
        else:
            assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (x, y)
    else:
        assert x == y, (x, y)
