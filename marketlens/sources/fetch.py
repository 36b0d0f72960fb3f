"""Fetching search pages from the remote search service, spread over tasks.

Requests are rows (search_id, country, page, params); they are spread over
``concurrency`` partitions and each task sends its requests one after another
through ``transport``, so at most ``concurrency`` requests are in flight.
Every request yields one landed row with the HTTP status (NULL when no answer
came), the error text and the body (``{}`` on failure). Fetching is a side
effect: land the result once (``land_pages``) and read from there, since every
action on the returned DataFrame would send the requests again.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.versioned import VersionedTable

# Python code of this module runs on executors; ship it with the task so they
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = (
    "search_id BIGINT, country STRING, page INT, fetched_at TIMESTAMP, "
    "status_code INT, error STRING, body STRING"
)

Transport = Callable[[dict], tuple]


def http_transport(url: str, headers: dict[str, str], timeout: float = 30.0) -> Transport:
    """A transport doing one HTTP GET per request. Credentials travel in
    ``headers`` (captured by the closure), never in DataFrame columns."""

    def send(params: dict) -> tuple:
        query = urllib.parse.urlencode(params)
        request = urllib.request.Request(f"{url}?{query}", headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, None, response.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, str(exc), "{}"
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
            return None, str(exc), "{}"

    return send


def _as_dict(params) -> dict:
    if params is None:
        return {}
    if isinstance(params, dict):
        return params
    return dict(params)


def fetch_search_pages(requests: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One landed row per request; ``requests`` has search_id, country, page, params."""

    def fetch(batches):
        for batch in batches:
            rows = []
            for search_id, country, page, params in zip(
                batch["search_id"], batch["country"], batch["page"], batch["params"]
            ):
                status, error, body = transport(_as_dict(params))
                fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                rows.append((search_id, country, page, fetched_at, status, error, body))
            yield pd.DataFrame(
                rows, columns=["search_id", "country", "page", "fetched_at", "status_code", "error", "body"]
            ).astype({"status_code": "Int32"})

    spread = requests.select("search_id", "country", "page", "params").repartition(concurrency)
    return spread.mapInPandas(fetch, FETCHED_SCHEMA)


def landing_table(spark, root: str) -> VersionedTable:
    """The landed pages under ``root``, partitioned by dataset."""
    return VersionedTable(spark, root, ("dataset",))


def land_pages(fetched: DataFrame, root: str, dataset: str) -> DataFrame:
    """Append fetched pages under ``root`` and return the rows just landed.

    Earlier fetches stay, those of other searches and the same page's own; a load
    takes each page's newest. The requests behind ``fetched`` are sent once here.
    """
    table = landing_table(fetched.sparkSession, root)
    version = table.append(fetched.withColumn("dataset", F.lit(dataset)))
    return table.read_version(version)
