"""Static reference data for Brazil's states, which no feed provides."""

from pyspark.sql import DataFrame, SparkSession

from balcao.session import literal_table

# The code and name of each of the 27 federative units, by region.
STATES_BY_REGION = {
    "Norte": {
        "AC": "Acre",
        "AM": "Amazonas",
        "AP": "Amapá",
        "PA": "Pará",
        "RO": "Rondônia",
        "RR": "Roraima",
        "TO": "Tocantins",
    },
    "Nordeste": {
        "AL": "Alagoas",
        "BA": "Bahia",
        "CE": "Ceará",
        "MA": "Maranhão",
        "PB": "Paraíba",
        "PE": "Pernambuco",
        "PI": "Piauí",
        "RN": "Rio Grande do Norte",
        "SE": "Sergipe",
    },
    "Centro-Oeste": {
        "DF": "Distrito Federal",
        "GO": "Goiás",
        "MS": "Mato Grosso do Sul",
        "MT": "Mato Grosso",
    },
    "Sudeste": {
        "ES": "Espírito Santo",
        "MG": "Minas Gerais",
        "RJ": "Rio de Janeiro",
        "SP": "São Paulo",
    },
    "Sul": {
        "PR": "Paraná",
        "RS": "Rio Grande do Sul",
        "SC": "Santa Catarina",
    },
}


def state_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per state, with columns `state`, `state_name` and `region`."""
    rows = [
        (code, name, region)
        for region, states in STATES_BY_REGION.items()
        for code, name in states.items()
    ]
    return literal_table(spark, rows, "state string, state_name string, region string")
