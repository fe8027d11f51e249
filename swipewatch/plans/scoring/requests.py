"""Validate and score the scoring service's JSON requests, and build the responses."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode_outer,
    rint,
    sort_array,
    struct,
    when,
)

from swipewatch.functions.dates import hour_start
from swipewatch.functions.labels import prediction
from swipewatch.functions.numbers import is_finite
from swipewatch.functions.payloads import (
    LIST_ENDPOINT,
    RECORD_KEYS,
    SINGLE_ENDPOINT,
    decode_payload,
)
from swipewatch.jobs import job
from swipewatch.ml.forest import Forest
from swipewatch.ml.inputs import INPUTS, LAST_CODE
from swipewatch.ml.registry import Registry
from swipewatch.sources.storage import cached, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import REQUESTS

# Validation statuses for the ``verdict`` column: valid, or an error in the payload, record or first invalid field.
OK = "ok"
BAD_PAYLOAD = "payload"
NOT_AN_OBJECT = "record"
MISSING = "missing"
WRONG_TYPE = "type"
OUT_OF_RANGE = "range"

# The only key in the JSON response.
RESPONSE_KEY = "isfraud"


def is_scoring_request() -> Column:
    """True for a request to one of the two scoring endpoints."""
    return col("endpoint").isin(SINGLE_ENDPOINT, LIST_ENDPOINT)


def is_accepted() -> Column:
    """True for a record that passed validation and can be scored."""
    return col("verdict") == OK


def _has_valid_type(name: str) -> Column:
    return (
        is_finite(name) & (col(name) == rint(name))
        if name in LAST_CODE
        else is_finite(name)
    )


def _field_checks() -> Iterator[tuple[str, str, Column]]:
    """Yield ``(status, field, failure condition)`` for each field validation rule, in order of precedence."""
    for name, key in zip(INPUTS, RECORD_KEYS, strict=True):
        yield MISSING, key, isnull(name)
        yield WRONG_TYPE, key, ~_has_valid_type(name)
        if name in LAST_CODE:
            yield OUT_OF_RANGE, key, ~col(name).between(0, LAST_CODE[name])


def explode_records(requests: DataFrame) -> DataFrame:
    """Explode payloads into one row per record, with a zero-based ``record_no``, ``is_object`` and the ten values.

    Other request columns are passed through. A request without records still produces one row, whose
    ``record_no`` is -1 for a malformed payload and null for an empty list.
    """
    passthrough_columns = requests.drop("payload").columns
    decoded = requests.select(
        *passthrough_columns, decode_payload().alias("records")
    ).withColumn("is_bad", isnull("records"))
    return decoded.select(
        *passthrough_columns,
        "is_bad",
        posexplode_outer("records").alias("place", "values"),
    ).select(
        *passthrough_columns,
        when(col("is_bad"), -1).otherwise(col("place")).alias("record_no"),
        isnotnull("values").alias("is_object"),
        *(col("values")[index].alias(name) for index, name in enumerate(INPUTS)),
    )


def check_records(requests: DataFrame) -> DataFrame:
    """Validate the rows of ``explode_records``, adding ``verdict`` and the first ``bad_field`` and casting the inputs.

    The ten inputs are null unless the record is accepted. ``is_well_typed`` is true when every field is present
    and has a valid type, regardless of range. The row for an empty list has a null ``verdict``.
    """
    records = explode_records(requests)
    statuses, fields, conditions = map(list, zip(*_field_checks(), strict=True))
    first_error_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    )
    status = (
        when(col("record_no") < 0, BAD_PAYLOAD)
        .when(col("is_object"), coalesce(get(lit(statuses), "fault"), lit(OK)))
        .when(isnotnull("record_no"), NOT_AN_OBJECT)
    )
    typed_inputs = (
        when(isnull("fault"), col(name))
        .cast("int" if name in LAST_CODE else "double")
        .alias(name)
        for name in INPUTS
    )
    return records.withColumn("fault", first_error_index).select(
        *records.drop("is_object", *INPUTS).columns,
        status.alias("verdict"),
        when(col("is_object"), get(lit(fields), "fault")).alias("bad_field"),
        *typed_inputs,
        least(*map(_has_valid_type, INPUTS)).alias("is_well_typed"),
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored scoring requests and return their validated records with request ID and endpoint."""
    requests = REQUESTS.delivered(spark, data_dir).filter(is_scoring_request())
    return check_records(requests.drop("received_at").dropDuplicates(["request_id"]))


def build_responses(records: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per request with its JSON ``response`` and any validation errors.

    The prediction is 0 or 1 for a single record and a list of floats for a list. Rejected records get null.
    """
    is_single = col("endpoint") == SINGLE_ENDPOINT
    record_no = col("record_no")
    as_int, as_float = (
        prediction().cast(dtype).cast("string") for dtype in ("int", "double")
    )
    prediction_json = coalesce(when(is_single, as_int).otherwise(as_float), lit("null"))
    indexed_prediction = when(
        record_no >= 0, struct(record_no, prediction_json.alias("text"))
    )
    record_error = concat_ws(
        " ", format_string("record %d:", record_no), "verdict", "bad_field"
    )
    error_message = when(
        record_no < 0, "the payload does not have the shape of its endpoint"
    ).otherwise(record_error)
    scored = records.withColumn("probability", forest.probability())
    requests = scored.groupBy("request_id", "endpoint").agg(
        array_join(sort_array(collect_list(indexed_prediction))["text"], ",").alias(
            "answers"
        ),
        F.min(record_no).alias("first_record"),
        min_by(error_message, when(~col("is_well_typed"), record_no)).alias(
            "type_problem"
        ),
        min_by(error_message, when(col("verdict") == OUT_OF_RANGE, record_no)).alias(
            "range_problem"
        ),
    )
    value = when(is_single, col("answers")).otherwise(format_string("[%s]", "answers"))
    response = when(
        ~col("first_record").eqNullSafe(-1),
        format_string(f'{{"{RESPONSE_KEY}":%s}}', value),
    )
    return requests.select(
        "request_id",
        response.alias("response"),
        isnull("first_record").alias("is_empty"),
        "type_problem",
        "range_problem",
    )


@job
def answer_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Respond to each stored request as the service does: one invalid record fails the whole request.

    A request is ``invalid`` if it violates the schema, and ``unscorable`` if it is empty or out of the model's
    range. The ``answers`` table also stores the reason for each rejection.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    reason = coalesce(
        "type_problem", "range_problem", when(col("is_empty"), "the list is empty")
    )
    outcome = (
        when(isnotnull("type_problem"), "invalid")
        .when(reason.isNotNull(), "unscorable")
        .otherwise(OK)
    )
    responses = build_responses(read_records(spark, data_dir), forest).select(
        "request_id",
        outcome.alias("outcome"),
        when(reason.isNull(), col("response")).alias("response"),
        reason.alias("reason"),
    )
    responses_table = StoredTable(spark, f"{work_folder(spark, output_dir)}/answers")
    responses_table.replace(responses)
    return responses_table.read().drop("reason")


@job
def encode_responses(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Build lenient responses: a rejected record gets null and the rest of the request is still scored."""
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    return build_responses(read_records(spark, data_dir), forest).select(
        "request_id", "response"
    )


@job
def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's ten values without validation. Missing values are null and non-numeric values are NaN."""
    requests = REQUESTS.read(spark, data_dir, "endpoint", "payload").filter(
        is_scoring_request()
    )
    return (
        explode_records(requests)
        .filter(col("record_no") >= 0)
        .select("request_id", "record_no", *INPUTS)
    )


@job
def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every record and write it to the ``accepted`` or ``rejected`` table."""
    folder = work_folder(spark, output_dir)
    accepted_table = StoredTable(spark, f"{folder}/accepted")
    rejected_table = StoredTable(spark, f"{folder}/rejected")
    with cached(
        read_records(spark, data_dir).drop("endpoint", "is_well_typed")
    ) as records:
        accepted_table.replace(records.filter(is_accepted()))
        rejected_table.replace(records.filter(~is_accepted()).drop(*INPUTS))
    return accepted_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )


@job
def request_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring service's request volume, retries and invalid input by hour and endpoint."""
    raw_requests = REQUESTS.delivered(spark, data_dir).filter(is_scoring_request())
    requests = raw_requests.groupBy(*raw_requests.columns).agg(
        (count("*") - 1).alias("retries")
    )
    is_record = col("record_no") >= 0
    is_first_row = coalesce("record_no", lit(0)) <= 0
    by_hour = check_records(requests).groupBy(
        hour_start("received_at").alias("hour_start"), "endpoint"
    )
    return by_hour.agg(
        count_if(is_first_row).alias("requests"),
        F.sum(when(is_first_row, col("retries"))).alias("retries"),
        count_if(~is_record).alias("bad_payloads"),
        count_if(is_record).alias("records"),
        coalesce(F.max("record_no") + 1, lit(0))
        .cast("bigint")
        .alias("largest_request"),
        count_if(is_record & ~is_accepted()).alias("bad_records"),
    )
