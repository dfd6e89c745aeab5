"""Customer accounts with normalized names, enriched with state name and region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, upper

from balcao.functions.text import person_name
from balcao.quality.rules import Rule
from balcao.silver.entity import Entity
from balcao.sources.states import state_dimension


def attach_region(customers: DataFrame) -> DataFrame:
    """Add `state_name` and `region`; both are null unless `state` exactly matches a known code."""
    # The state dimension has 27 rows at any data volume, so it is always safe to broadcast.
    return customers.join(
        broadcast(state_dimension(customers.sparkSession)), "state", "left"
    )


def _derive(customers: DataFrame) -> DataFrame:
    raw_name = col("customer_name")
    derived_cols = {
        "original_name": raw_name,
        "customer_name": person_name(raw_name),
        "state": upper("state"),
    }
    return attach_region(customers.withColumns(derived_cols))


CUSTOMERS = Entity(
    name="customers",
    key=("customer_id",),
    precedence=("registered_at", "customer_name", "state", "country"),
    columns=(
        "customer_id",
        "original_name",
        "customer_name",
        "state",
        "state_name",
        "region",
        "country",
        "registered_at",
    ),
    # Rule names match those used in the business's data quality reports.
    rules=(
        Rule("id_cliente_preenchido", "customer_id IS NOT NULL"),
        Rule("regiao_preenchida", "region IS NOT NULL"),
    ),
    derive=_derive,
)
