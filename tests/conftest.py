import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from sojourn.session import SESSION_SETTINGS
from sojourn.sources.tables import SCHEMAS

TABLES = ("flow_events", "annex_events", "flow_types", "visit_types", "location_pods", "doctors", "time_periods", "patients")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("sojourn-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    """A DataFrame with a table's declared schema from tuples in column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(spark, folder, tables: dict) -> str:
    """Write DataFrames as `<folder>/<name>.parquet` and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def same_rows(spark_df, expected_pdf, float_tol=1e-6):
    """Compare a Spark result with a pandas frame as multisets of rows."""
    import numpy as np

    got = spark_df.toPandas()
    cols = list(got.columns)
    exp = expected_pdf[cols]

    def norm(df):
        df = df.copy()
        for c in df.columns:
            if df[c].dtype.kind == "f":
                df[c] = df[c].round(6)
            elif df[c].dtype.kind in "Mm":
                df[c] = df[c].astype("datetime64[us]")
        return df.sort_values(cols, na_position="first").reset_index(drop=True)

    a, b = norm(got), norm(exp)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in cols:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            assert np.allclose(a[c].astype(float), b[c].astype(float), atol=float_tol, equal_nan=True), c
        else:
            assert (a[c].astype(str).values == b[c].astype(str).values).all(), c
