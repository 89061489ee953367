import datetime as dt
import math

import duckdb

TABLES = ["ocr_results", "ocr_annotations", "export_files", "lexicon_values", "lexicon_aliases",
          "location_categories", "name_submissions", "sheet_images", "archived_visits"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
