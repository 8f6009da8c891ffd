import math

import duckdb
import pandas as pd


def rows(df, cols=None):
    """Collected rows as sorted tuples, floats rounded, for order-free comparison."""
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    if cols is not None:
        pdf = pdf[cols]
    out = []
    for rec in pdf.itertuples(index=False):
        vals = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, float):
                vals.append(round(v, 9))
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_localize(None) if v.tzinfo is not None else v)
            elif hasattr(v, "tolist"):
                vals.append(tuple(v.tolist()))
            elif isinstance(v, (list, tuple)):
                vals.append(tuple(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql, tables, data_dir, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    pdf = con.execute(sql).df()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].dt.tz_localize(None) if pdf[c].dt.tz is not None else pdf[c]
    return rows(pdf, cols)
