import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["user_plays", "artist_alias_lines", "artist_name_lines", "movie_ratings", "cover_lines",
          "mail_files", "housing_lines", "state_stat_lines", "connection_lines", "visit_lines", "incidents", "severity_types",
          "event_types", "log_features"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="tessera-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.tessera.output.dir", out + "/out")
               .getOrCreate())
    session.sparkContext.setCheckpointDir(out + "/ckpt")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data01():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(a, b, rel=1e-6):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
                if len(x) != len(y) or not rows_equal([x], [y], rel):
                    return False
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif math.isnan(x) or math.isnan(y):
                    if not (math.isnan(x) and math.isnan(y)):
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_same_rows(df, sql, data_dir, rel=1e-6):
    """Compare a Spark result with DuckDB SQL over the same tables, as multisets."""
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(r) for r in cur.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    got_sorted = sorted(got, key=lambda r: _key(_norm(r)))
    want_sorted = sorted(want, key=lambda r: _key(_norm(r)))
    assert len(got) == len(want), (len(got), len(want))
    assert rows_equal(got_sorted, want_sorted, rel), (got_sorted[:5], want_sorted[:5])
