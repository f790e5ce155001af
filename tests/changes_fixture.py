"""Builders of small change-log tables for tests (all ids and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

CHANGE_SCHEMA = (
    "event_id STRING, athlete_id BIGINT, event_name STRING, "
    "dynamodb STRUCT<Keys: STRUCT<PK: STRUCT<S: STRING>, SK: STRUCT<S: STRING>>, NewImage STRING, OldImage STRING, "
    "ApproximateCreationDateTime DOUBLE, SequenceNumber STRING, SizeBytes BIGINT>, arrived_at TIMESTAMP"
)


def tag(value):
    """A plain value in the store's typed JSON form."""
    if value is None:
        return {"NULL": True}
    if isinstance(value, bool):
        return {"BOOL": value}
    if isinstance(value, (int, float)):
        return {"N": str(value)}
    if isinstance(value, list):
        return {"L": [tag(v) for v in value]}
    if isinstance(value, dict):
        return {"M": {k: tag(v) for k, v in value.items()}}
    return {"S": value}


def image(pk: str, sk: str, **attrs) -> str:
    return json.dumps({"PK": tag(pk), "SK": tag(sk), **{k: tag(v) for k, v in attrs.items()}})


def change(event_id, athlete, event, pk, sk, epoch, seq, new=None, old=None, arrived=None):
    arrived = arrived or dt.datetime.fromtimestamp((epoch or 0) + 1, dt.timezone.utc).replace(tzinfo=None)
    return (event_id, athlete, event, ((({"S": pk}), ({"S": sk})), new, old, epoch, seq, 100), arrived)


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)
