"""The people API as a Spark source: requests are issued on executors, in parallel.

``fetch`` takes a DataFrame of requests (``request_id, url`` and whatever else the transport
needs) and calls a transport for each row; a transport returns ``(status, body, error)``, and
if it raises, only its own row is marked. The responses are checkpointed at once, so later
steps that read them several times never issue a request a second time.
"""

from __future__ import annotations

import inspect
import urllib.error
import urllib.request
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J

# (request row, timeout_seconds) -> (http status or None, body or None, error or None)
# A transport of three arguments is given (request_id, url, timeout_seconds).
Transport = Callable[..., tuple]

ANSWER_SCHEMA = "status int, error string, body string"
DEFAULT_TIMEOUT = 10.0


def http_transport(request: Any, timeout: float) -> tuple:
    """GET the request's ``url``; HTTP errors and connection failures come back as values, not raised."""
    try:
        with urllib.request.urlopen(request.url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, type(exc).__name__


def fetch(
    requests: DataFrame,
    transport: Transport = http_transport,
    timeout: float = DEFAULT_TIMEOUT,
    max_parallel: int | None = None,
) -> DataFrame:
    """Responses ``request_id, status, error, body``, one per request, checkpointed.

    Requests are dealt out by their id, not by their few bytes, so all executors call at
    once. ``max_parallel``: how many requests run at a time (default: one per core). A Python
    worker holds the bodies of some hundred responses at most, however many a task asks for.
    """
    by_url = len(inspect.signature(transport).parameters) == 3

    # A row-wise function gets few rows at a time; an Arrow batch could hold thousands of bodies.
    @F.udf(ANSWER_SCHEMA, useArrow=False)
    def answer(request: Any) -> tuple:
        try:
            status, body, error = transport(request.request_id, request.url, timeout) if by_url else transport(request, timeout)
            return None if status is None else int(status), error, body
        except Exception as exc:
            return None, type(exc).__name__, None

    parallel = max_parallel or requests.sparkSession.sparkContext.defaultParallelism
    reqs = requests.repartition(parallel, "request_id")
    answers = reqs.select(F.col("request_id").cast("long"), answer.asNondeterministic()(F.struct(*reqs.columns)).alias("_answer"))
    return answers.select("request_id", "_answer.*").checkpoint(eager=True)


def summarize(responses: DataFrame) -> DataFrame:
    """``request_id, status, error, record_count`` per response.

    ``record_count``: elements of ``results`` when the body is a JSON object with such an array.
    """
    count = F.when(J.is_json(F.col("body")), F.size(J.results_objects(F.col("body"))))
    return responses.select("request_id", "status", "error", count.alias("record_count"))


def skip_reason(status: Column, body: Column) -> Column:
    """Why a response may not be landed; NULL when it may.

    Landing checks the status and JSON syntax only: a body without results still lands.
    """
    return (
        F.when(status.isNull(), "no_connection")
        .when(~status.between(200, 299), "http_status")
        .when(body.isNull(), "no_body")
        .when(~J.is_json(body), "not_json")
        .when(F.rlike(body, F.lit(r"^\s*null\s*$")), "json_null")
    )


def landable(responses: DataFrame) -> DataFrame:
    """Responses whose body may be landed."""
    return responses.where(skip_reason(F.col("status"), F.col("body")).isNull())
