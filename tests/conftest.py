import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["fishing_positions", "position_csv_rows", "sea_temperature", "monthly_effort",
          "tile_requests", "flag_states", "dataset_catalog"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tessera-test-checkpoint-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", checkpoint)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(checkpoint)
    yield s


@pytest.fixture
def moved(spark, monkeypatch):
    """Columns of every frame that is dealt to tasks in ranges during a test."""
    frames, kind = [], type(spark.range(1))
    deal = kind.repartitionByRange
    monkeypatch.setattr(kind, "repartitionByRange", lambda df, *how: frames.append(df.columns) or deal(df, *how))
    return frames


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _is_seq(v):
    return isinstance(v, (list, tuple, np.ndarray))


def _scalar(v):
    return v.item() if isinstance(v, np.generic) else v


def _key(v):
    v = _scalar(v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if _is_seq(v):
        return (1, repr([_key(x) for x in list(v)]))
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, repr(v))


def _same(a, b, rel=1e-9) -> bool:
    a, b = _scalar(a), _scalar(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if _is_seq(a):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys=None, rel=1e-9):
    """Spark result equals expected rows as a multiset (floats compared relatively)."""
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    cols = list(keys) if keys else list(got.columns)

    def rows(df):
        recs = [tuple(None if (not _is_seq(v) and pd.isna(v)) else _scalar(v)
                      for v in r) for r in df.itertuples(index=False, name=None)]
        idx = [list(df.columns).index(c) for c in cols]
        return sorted(recs, key=lambda r: tuple(_key(r[i]) for i in idx) + tuple(_key(x) for x in r))

    for g, e in zip(rows(got), rows(exp)):
        assert all(_same(x, y, rel) for x, y in zip(g, e)), (g, e)


def assert_matches_sql(spark_df, root: str, sql: str, keys=None, rel=1e-9):
    con = duck(root)
    expected = con.execute(sql).fetchdf()
    assert_frames_match(spark_df, expected, keys, rel)
