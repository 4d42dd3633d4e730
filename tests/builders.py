"""Builders for small club folders that tests write and jobs read.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from turnstile.session import output_root
from turnstile.sources.schemas import SCHEMAS
from turnstile.sources.tables import scan_table

T0 = dt.datetime(2024, 12, 1, 9, 0, 0)


def write_club(spark: SparkSession, **tables: list[dict]) -> str:
    """Write each given table (rows as dicts) and every other club table empty; return the folder."""
    folder = tempfile.mkdtemp(prefix="club-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def user(uid: int, role: str = "member", email: str | None = None, **extra) -> dict:
    return {"id": uid, "name": f"User {uid}", "email": email or f"user{uid}@example.com", "role": role,
            "auto_payment": False, "created_at": dt.datetime(2024, 1, 1), **extra}


def command(rid: int, route: str, user_id: int | None, path: str, body=None, minutes: float = 0,
            ts: dt.datetime | None = None, received_delay: dt.timedelta = dt.timedelta(seconds=1)) -> dict:
    """A command stamped ``minutes`` after 2024-12-01 09:00 (or at ``ts``)."""
    when = ts or (T0 + dt.timedelta(minutes=minutes))
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return {"request_id": rid, "ts": when, "received_at": when + received_delay, "client": "198.51.100.7",
            "route": route, "path": path, "user_id": user_id, "body": text}


def outcomes(df, key: str = "request_id", col: str = "outcome") -> dict:
    return {r[key]: r[col] for r in df.collect()}


def written(spark: SparkSession, job: str, table: str) -> DataFrame:
    """The snapshot of ``table`` that the last run of ``job`` wrote."""
    return scan_table(spark, max(glob.glob(f"{output_root(spark)}/{job}/run-*"), key=os.path.getmtime), table)
