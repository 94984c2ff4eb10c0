"""Store records from the store API.

Responses are logged one per request: ``store_number, status_code, body,
fetched_at``. A status-200 body is one JSON store object. Parsing is
``from_json`` with an all-text schema, so numbers keep their literal text.
Fetching itself runs on executors, a bounded number of requests at a time.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillstar.functions import rules

STORE_FIELDS = [
    "index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
    "opening_date", "store_type", "latitude", "country_code", "continent",
]
STORE_SCHEMA = StructType([StructField(f, StringType()) for f in STORE_FIELDS])
OK = 200


def parse_store_body(body) -> "F.Column":
    """Parses a response body into a struct of the store fields as raw text."""
    return F.from_json(body, STORE_SCHEMA, {"mode": "PERMISSIVE"})


def store_records(responses: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """One record per status-200 response, fields as text, NA tokens as null."""
    ok = responses.filter(F.col("status_code") == OK)
    parsed = ok.withColumn("_store", parse_store_body(F.col("body")))
    na = rules.NA_TOKENS
    cols = [F.when(~F.col(f"_store.{f}").isin(na), F.col(f"_store.{f}")).alias(f) for f in STORE_FIELDS]
    lineage = [F.col("store_number"), F.col("fetched_at"), F.col("body")] if keep_lineage else []
    return parsed.select(*lineage, *cols)


def latest_store_records(responses: DataFrame) -> DataFrame:
    """One raw record per store number: the body of its latest status-200 response.

    Store numbers with only error responses are left out; nothing is cleaned.
    """
    latest = (
        responses.filter(F.col("status_code") == OK)
        .groupBy("store_number")
        .agg(F.max_by("body", "fetched_at").alias("body"))
    )
    parsed = latest.withColumn("_store", parse_store_body(F.col("body")))
    return parsed.select("store_number", *[F.col(f"_store.{f}").alias(f) for f in STORE_FIELDS])


RESPONSE_SCHEMA = StructType(
    [
        StructField("store_number", LongType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
    ]
)


def fetch_store_responses(
    store_numbers: DataFrame,
    url_template: str,
    headers: dict[str, str] | None = None,
    concurrency: int = 8,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetches one response per store number on executors.

    ``url_template`` holds ``{store_number}``. ``concurrency`` partitions run
    at once, which caps the simultaneous requests to the API. Non-200 answers
    are kept with their status so that a later run can retry them.
    """
    headers = dict(headers or {})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for number in batch["store_number"]:
                url = url_template.format(store_number=int(number))
                request = urllib.request.Request(url, headers=headers)
                try:
                    with urllib.request.urlopen(request, timeout=timeout) as reply:
                        status = getattr(reply, "status", None) or OK
                        body = reply.read().decode("utf-8")
                except urllib.error.HTTPError as err:
                    status, body = err.code, json.dumps({"message": str(err.reason)})
                except OSError as err:
                    status, body = 599, json.dumps({"message": str(err)})
                out.append((int(number), int(status), body))
            yield pd.DataFrame(out, columns=["store_number", "status_code", "body"])

    keys = store_numbers.select(F.col("store_number").cast("bigint")).repartition(concurrency)
    fetched = keys.mapInPandas(fetch, RESPONSE_SCHEMA)
    return fetched.withColumn("fetched_at", F.localtimestamp())
