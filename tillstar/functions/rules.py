"""Values the cleaning rules check against.

These lists and patterns define what a valid record looks like in the retail
sources. They are kept together so that a rule change is a one-line edit.
"""

# Text that pandas-style CSV readers treat as a missing value. Applied to the
# CSV-shaped sources (card files, store records, product catalogue).
NA_TOKENS = [
    "", "NULL", "null", "None", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# The only missing-value marker of the database and JSON sources.
NULL_TEXT = ["NULL"]

# Identifier formats, matched against the whole value.
UUID_PATTERN = r"[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}"
STORE_CODE_PATTERN = r"[A-Z]{2,3}-[A-Z0-9]{8}"
EAN_PATTERN = r"[0-9]{12,13}"
PRODUCT_CODE_PATTERN = r"[a-zA-Z0-9]{2}-[0-9]{6,7}[a-zA-Z]"
ORDER_PRODUCT_CODE_PATTERN = r"[a-zA-Z][0-9]-[0-9]{5,7}[a-zA-Z]"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

# Customers.
COUNTRIES = ["United Kingdom", "United States", "Germany"]
COUNTRY_CODES = ["GB", "US", "DE"]
COUNTRY_CODE_REPAIRS = {"GGB": "GB"}
NAME_FORBIDDEN = r"[^a-zA-Z-]"

# Payment cards: accepted providers with the card-number lengths each issues.
CARD_PROVIDER_LENGTHS = {
    "VISA 13 digit": [13],
    "VISA 16 digit": [16],
    "VISA 19 digit": [19],
    "JCB 15 digit": [15],
    "JCB 16 digit": [16],
    "Discover": [16],
    "Mastercard": [16],
    "Maestro": list(range(12, 21)),
    "American Express": [15],
    "Diners Club / Carte Blanche": [14],
}
CARD_NUMBER_MIN_LENGTH = 12
CARD_NUMBER_MAX_LENGTH = 19

# Stores.
CONTINENTS = ["Europe", "America"]
STORE_TYPES = ["Local", "Super Store", "Mall Kiosk", "Outlet", "Web Portal"]

# Products.
CATEGORIES = [
    "homeware", "toys-and-games", "food-and-drink", "pets",
    "sports-and-leisure", "health-and-beauty", "diy",
]
AVAILABILITY = ["Still_avaliable", "Removed"]
AVAILABILITY_REPAIRS = {"Still_avaliable": "Still_available"}
AVAILABLE_LABEL = "Still_available"
REMOVED_LABEL = "Removed"
PRICE_SYMBOL = "£"
# Kilograms per ounce as the catalogue has always converted it.
OUNCE_KG = 0.0284

# Weight classes: upper bounds in kilograms, exclusive; the last is open.
WEIGHT_CLASSES = [("Light", 2.0), ("Mid_Sized", 40.5), ("Heavy", 140.5), ("Truck_Required", None)]

# Sale instants.
TIME_PERIODS = ["Morning", "Midday", "Evening", "Late_Hours"]
MONTH_RANGE = (1, 12)
DAY_RANGE = (1, 31)
YEAR_RANGE = (1980, 2022)

# Sales channel of a store code.
WEB_PREFIX = "WEB"
