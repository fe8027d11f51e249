"""Parsing of the JSON payloads of scoring requests.

``from_json`` ignores trailing text after the first value, cannot distinguish a record from a string containing
one, and cannot keep the valid records in a list with a malformed one. A scoring service needs to handle all
three cases, so payloads go through a strict parser.
"""

import json
import math
import re
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from swipewatch.functions.numbers import JSON_NUMBER
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The single-record and batch endpoints, and the JSON key that holds a batch request's records.
SINGLE_ENDPOINT = "/predict"
LIST_ENDPOINT = "/predict_batch"
LIST_KEY = "transactions"

# Record keys in validation order. Lowercased, they are the model's feature names.
RECORD_KEYS = (
    "TX_AMOUNT",
    "x_customer_id",
    "y_customer_id",
    "mean_amount",
    "std_amount",
    "mean_nb_tx_per_day",
    "x_terminal_id",
    "y_terminal_id",
    "day_of_week",
    "hour",
)

_QUOTED_NUMBER = re.compile(JSON_NUMBER)
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)
# Three nesting levels: body, record list and record. Deeper values must be well formed, but are never read.
_MAX_USED_DEPTH = 3


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _as_number(value: object) -> float | None:
    if value is None or isinstance(value, float):
        return value
    return (
        float(value)
        if isinstance(value, str) and _QUOTED_NUMBER.fullmatch(value)
        else math.nan
    )


def _decode(decoder: json.JSONDecoder, payload: str) -> object:
    """Decode JSON of any depth.

    If the recursion limit is hit, validate nested values iteratively and replace those deeper than
    ``_MAX_USED_DEPTH`` with empty lists.
    """
    with suppress(RecursionError):
        return decoder.decode(payload)
    stack = [[]]
    for token in _TOKEN.findall(payload):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            decoder.decode(value)
            stack[-1].append(value if len(stack) <= _MAX_USED_DEPTH else "[]")
    if len(stack) > 1:
        raise ValueError("a bracket is not closed")
    return decoder.decode("".join(stack[0]))


def _parse_records(
    decoder: json.JSONDecoder, endpoint: str, payload: str | None
) -> list | None:
    try:
        body = _decode(decoder, payload or "")
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    records = [body] if endpoint == SINGLE_ENDPOINT else body.get(LIST_KEY)
    if not isinstance(records, list):
        return None
    return [
        (
            [_as_number(record.get(key)) for key in RECORD_KEYS]
            if isinstance(record, dict)
            else None
        )
        for record in records
    ]


def decode_payload(
    endpoint_col: str = "endpoint", payload_col: str = "payload"
) -> Column:
    """Parse a payload into an array of records, each an array of values in ``RECORD_KEYS`` order.

    The result is null if the payload does not match its endpoint's schema. A record is null if it is not a JSON
    object. A value is null if it is missing or null, and NaN if it is neither a number nor a numeric string.
    """

    @arrow_udf("array<array<double>>")
    def decode_payloads(endpoints: pa.Array, payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
        requests = zip(endpoints.to_pylist(), payloads.to_pylist(), strict=True)
        return pa.array(
            [_parse_records(decoder, *request) for request in requests],
            pa.list_(pa.list_(pa.float64())),
        )

    return decode_payloads(endpoint_col, payload_col)
