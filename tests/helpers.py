import math
from datetime import datetime, timezone

import pandas as pd


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
    if isinstance(v, datetime):
        return pd.Timestamp(v if v.tzinfo else v.replace(tzinfo=timezone.utc)).tz_convert("UTC")
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


def assert_same_rows(spark_df, duck_rel):
    got = spark_df.toPandas()
    exp = duck_rel.df()
    assert list(got.columns) == list(exp.columns)
    assert rows_of(got) == rows_of(exp)
