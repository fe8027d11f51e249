"""The model's ten input features and their encoding as a 38-slot feature vector."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when

from swipewatch.functions.dates import batch_start, calendar_fields
from swipewatch.functions.labels import is_labelled
from swipewatch.functions.numbers import all_finite, is_finite
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.tables import (
    CUSTOMERS,
    PROFILE_NUMERIC_COLUMNS,
    TERMINAL_POSITION,
    TERMINALS,
    TRANSACTIONS,
    literal_table,
)

NUMERIC_INPUTS = ("tx_amount", *PROFILE_NUMERIC_COLUMNS, *TERMINAL_POSITION)
INPUTS = (*NUMERIC_INPUTS, "day_of_week", "hour")

# Highest category code of each calendar input, counting from 0. One-hot encoding drops it, leaving all zeros.
LAST_CODE = {"hour": 23, "day_of_week": 7}

# (input name, one-hot category code) for each vector slot. The code is None for unscaled numeric inputs.
SLOTS: tuple[tuple[str, int | None], ...] = (
    *(
        (name, code)
        for name, last_code in LAST_CODE.items()
        for code in range(last_code)
    ),
    *((name, None) for name in NUMERIC_INPUTS),
)


def with_inputs(
    transactions: DataFrame, customers: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Left join the customer and terminal profiles and add calendar fields. Null or unmatched ids yield nulls."""
    with_customer = salted_lookup_join(
        transactions, customers, "customer_id", "transaction_id"
    )
    return salted_lookup_join(
        with_customer, terminals, "terminal_id", "transaction_id"
    ).withColumns(calendar_fields())


def read_inputs(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read one row per transaction with its keys, timestamp, ``batch_start``, ten inputs and ``extra_cols``."""
    transactions = TRANSACTIONS.read(
        spark,
        data_dir,
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        *extra_cols,
    )
    joined = with_inputs(
        transactions, CUSTOMERS.read(spark, data_dir), TERMINALS.read(spark, data_dir)
    )
    return joined.withColumn("batch_start", batch_start())


def is_scorable() -> Column:
    """Return true where all ten inputs are finite."""
    return all_finite(INPUTS)


def is_usable() -> Column:
    """Return true where a row is scorable and labelled, so it can be used for training or evaluation."""
    return is_scorable() & is_labelled()


def read_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id, batch, label and inputs of every scorable, labelled transaction."""
    usable_df = read_inputs(spark, data_dir, "tx_fraud").filter(is_usable())
    return usable_df.select("transaction_id", "batch_start", "tx_fraud", *INPUTS)


def unscorable_reason() -> Column:
    """Return a message naming the first missing or non-finite input, or null for a scorable row."""
    return coalesce(
        *(when(~is_finite(name), f"{name} is missing or not finite") for name in INPUTS)
    )


def unpivot_inputs(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the inputs into ``input_name, value`` rows, keeping only finite values."""
    casted_df = df.select(*id_cols, *(col(name).cast("double") for name in INPUTS))
    return casted_df.unpivot(list(id_cols), list(INPUTS), "input_name", "value").filter(
        is_finite("value")
    )


def slot_values(inputs: Sequence[str] = INPUTS) -> Column:
    """Encode the given inputs as an array. With all inputs, it matches the vector that ``encoder`` produces."""
    slots = (
        col(name) if code is None else col(name) == code
        for name, code in SLOTS
        if name in inputs
    )
    return array(*(slot.cast("double") for slot in slots))


def encoder(spark: SparkSession, extra_inputs: Sequence[str] = ()) -> PipelineModel:
    """Build the pipeline that assembles the ``features`` vector: the 38 slots, followed by any extra columns.

    One-hot sizes are set through column metadata rather than learned, so they do not depend on which hours occur.
    """
    calendar_df = literal_table(
        spark, [], ", ".join(f"{name} int" for name in LAST_CODE)
    )
    for name, last_code in LAST_CODE.items():
        calendar_df = calendar_df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": last_code + 1}}
        )
    encoded_cols = [f"{name}_encoded" for name in LAST_CODE]
    one_hot = OneHotEncoder(inputCols=list(LAST_CODE), outputCols=encoded_cols).fit(
        calendar_df
    )
    assembler = VectorAssembler(
        inputCols=[*encoded_cols, *NUMERIC_INPUTS, *extra_inputs], outputCol="features"
    )
    return PipelineModel([one_hot, assembler])
