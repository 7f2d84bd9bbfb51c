import math

import duckdb


def norm(v, places=6):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, places))
    if isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, int):
        return (2, float(v))
    return (3, str(v))


def rows_of(df):
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def duck(source: str):
    con = duckdb.connect()
    for t in ("card_txns", "model_scores", "txn_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(tuple(norm(x) for x in r) for r in cur.fetchall())
