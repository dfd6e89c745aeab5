"""Business thresholds and labels shared by all tables and reports.

The labels are in Portuguese because they are data values shown in business reports.
"""

from decimal import Decimal

# Sales channels.
ONLINE = "ecommerce"
STORE = "loja_fisica"

# Price bands, highest first. Each value is an exclusive lower bound on product price.
PRICE_BAND_FLOORS = {"PREMIUM": 1000, "MEDIO": 500}
BASE_PRICE_BAND = "BASICO"

# Customer segments, highest first. Each value is an inclusive lower bound on customer revenue.
VIP = "VIP"
SEGMENT_FLOORS = {VIP: 22000, "TOP_TIER": 17000}
BASE_SEGMENT = "REGULAR"
SEGMENTS = (*SEGMENT_FLOORS, BASE_SEGMENT)

# Price positions relative to competitors.
MOST_EXPENSIVE = "MAIS_CARO_QUE_TODOS"
CHEAPEST = "MAIS_BARATO_QUE_TODOS"
ABOVE_MEAN = "ACIMA_DA_MEDIA"
BELOW_MEAN = "ABAIXO_DA_MEDIA"
AT_MEAN = "NA_MEDIA"

# A quote below this fraction of our own price is probably a collection error.
SUSPECT_PRICE_RATIO = Decimal("0.60")

# Sales of unregistered products must stay strictly under this percentage of all sales.
MAX_UNREGISTERED_PCT = 1

# Placeholder labels shown in reports for products missing from the catalog.
UNKNOWN_PRODUCT_NAME = "Produto não cadastrado"
UNKNOWN_PRODUCT_GROUP = "Não cadastrado"

# Honorific prefixes found in customer names.
HONORIFICS = ("Sr.", "Sra.", "Srta.", "Dr.", "Dra.")

# Weekday names, starting with Sunday.
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
