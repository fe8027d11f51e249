"""Unpivot customers and terminals into entities. Their ids overlap, so the key is ``(entity_kind, entity_id)``."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

CUSTOMER = "customer"
TERMINAL = "terminal"


def explode_entities() -> Column:
    """Explode each row into ``entity_kind, entity_id`` rows for its customer and its terminal, keeping null ids."""
    return inline(
        array(
            *(
                struct(
                    lit(kind).alias("entity_kind"), col(f"{kind}_id").alias("entity_id")
                )
                for kind in (CUSTOMER, TERMINAL)
            )
        )
    )
