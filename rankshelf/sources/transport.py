"""Transports that fetch responses for a DataFrame of requests.

A transport takes requests with a `url` column and returns one row per request, with `status`, `body`,
`error` and `fetched_at` (UTC) added. A failed request still produces a row, with a null status and the
cause in `error`. A transport that retries also adds `earlier_attempts`, without response bodies.
"""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rankshelf.functions.clock import moscow_to_utc
from rankshelf.operators.stacking import union_by_name

Transport = Callable[[DataFrame], DataFrame]

ATTEMPT_TYPE = pa.struct(
    {"status": pa.int32(), "error": pa.string(), "fetched_at": pa.timestamp("us")}
)
RESPONSE_SCHEMA = pa.schema(
    [*ATTEMPT_TYPE, ("body", pa.string()), ("earlier_attempts", pa.list_(ATTEMPT_TYPE))]
)
RESPONSES_PER_BATCH = 256
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET and return its status and body. Only characters invalid in a URL, such as Cyrillic, are escaped."""
    try:
        response = urllib.request.urlopen(
            urllib.parse.quote(url, safe=URL_SAFE_CHARS), timeout=timeout_s
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, with at most `tasks` * `threads` in flight.

    Transport failures, throttling and server errors are retried with exponential backoff, up to
    `attempts` tries in total. The result of the last attempt is returned.
    """

    tasks: int = 8
    threads: int = 4
    timeout_s: float = 30.0
    attempts: int = 3
    pause_s: float = 0.25
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        response_fields = from_arrow_schema(RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
        schema = StructType([*requests.schema, *response_fields])
        return requests.repartition(self.tasks, "url").mapInArrow(
            self._answer_batches, schema
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                    requests = batch.slice(start, RESPONSES_PER_BATCH)
                    responses = list(
                        pool.map(self._answer, requests["url"].to_pylist())
                    )
                    columns = (
                        requests.columns
                        + pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA).columns
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, requests.schema.names + RESPONSE_SCHEMA.names
                    )

    def _answer(self, url: str) -> dict:
        results = [self._attempt(url)]
        while len(results) < self.attempts and _is_transient(results[-1]["status"]):
            time.sleep(self.pause_s * 2 ** (len(results) - 1))
            results.append(self._attempt(url))
        return {**results[-1], "earlier_attempts": results[:-1]}

    def _attempt(self, url: str) -> dict:
        status = body = error = None
        try:
            status, body = self.get(url, self.timeout_s)
        except (OSError, ValueError, LookupError, http.client.HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return {"status": status, "body": body, "error": error, "fetched_at": now}


def _is_transient(status: int | None) -> bool:
    return (
        status in (None, HTTPStatus.TOO_MANY_REQUESTS)
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Replays recorded responses to reproduce past runs offline.

    Each request is matched on `key` to the recorded row with the highest `attempt_id`. Unmatched requests
    get the status `unrecorded`. A missing `fetched_at` defaults to the start time of the run.
    """

    recorded: DataFrame
    key: Sequence[str]
    attempt_id: str
    unrecorded: int | None = HTTPStatus.NOT_FOUND.value

    def __call__(self, requests: DataFrame) -> DataFrame:
        # Select the latest attempts by id alone, so that response bodies are joined once and never sorted to deduplicate.
        latest_ids = self.recorded.groupBy(*self.key).agg(
            F.max(self.attempt_id).alias(self.attempt_id)
        )
        requests_with_ids = requests.join(latest_ids, list(self.key), "left")
        responses = self.recorded.join(
            requests_with_ids, [*self.key, self.attempt_id]
        ).distinct()
        responses = union_by_name(
            responses, requests_with_ids.where(isnull(self.attempt_id))
        )
        timestamp_columns = ["fetched_at"] if "fetched_at" in responses.columns else []
        is_recorded = col(self.attempt_id).isNotNull()
        return responses.select(
            *requests.columns,
            when(is_recorded, col("status")).otherwise(self.unrecorded).alias("status"),
            "body",
            "error",
            coalesce(*timestamp_columns, moscow_to_utc("created_at")).alias(
                "fetched_at"
            ),
        )
