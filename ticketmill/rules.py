"""The support desk's business rules, defined as constants."""

from typing import NamedTuple

# Placeholder strings that export tools write for missing values. Matched exactly, before trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex for a valid customer email address.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"

# Valid (min, max) range of each numeric field.
NUMBER_RANGES = {
    "customer_age": (0, 120),
    "customer_tenure_months": (0, 720),
    "previous_tickets": (0, 500),
    "customer_satisfaction_score": (1, 5),
    "first_response_time_hours": (0, 500),
    "resolution_time_hours": (0, 2000),
    "issue_complexity_score": (1, 10),
}

# Outliers lie more than this many interquartile ranges below Q1 or above Q3. The tolerance prevents
# floating-point error from flagging a value exactly on a bound as an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# Rows per chunk for chunked cleaning and reporting of an export.
CHUNK_ROWS = 20_000

# Accepted lowercase spellings of boolean flag values.
YES_SPELLINGS = ("yes", "y", "true", "1", "1.0")
NO_SPELLINGS = ("no", "n", "false", "0", "0.0")

# The allowed values of each field with a controlled vocabulary, in canonical form.
ALLOWED_VALUES = {
    "priority": ("Low", "Medium", "High", "Urgent"),
    "status": ("Open", "Closed", "In Progress", "Pending Customer", "Resolved"),
    "channel": ("Chat", "Email", "Phone", "Social Media", "Web Form"),
    "region": (
        "Africa",
        "Asia",
        "Australia",
        "Europe",
        "North America",
        "South America",
    ),
    "customer_gender": ("Male", "Female", "Other"),
    "subscription_type": ("Basic", "Enterprise", "Free", "Premium"),
    "operating_system": ("Android", "Linux", "MacOS", "Windows", "iOS"),
    "browser": ("Chrome", "Edge", "Firefox", "Safari"),
    "payment_method": (
        "Bank Transfer",
        "Credit Card",
        "Crypto",
        "Debit Card",
        "PayPal",
    ),
    "customer_segment": ("Corporate", "Individual", "Small Business"),
}

# Alternative lowercase spellings, mapped to their canonical values.
SYNONYMS = {
    "priority": {"med": "Medium"},
    "status": {"inprogress": "In Progress"},
    "customer_gender": {"m": "Male", "f": "Female"},
    "operating_system": {"mac os": "MacOS"},
}

# Cleaning standardizes these fields; the other vocabularies are only audited.
STANDARDIZED_FIELDS = (
    "priority",
    "status",
    "channel",
    "customer_gender",
    "operating_system",
)

HIGH_PRIORITIES = ("High", "Urgent")
RESOLVED_STATUSES = ("Closed", "Resolved")
GOOD_SATISFACTION = 4


class Banding(NamedTuple):
    """Bin edges and labels for a numeric column. Intervals are right-closed: (low, high]."""

    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False


# Binned feature definitions, keyed by output column.
BANDINGS = {
    "customer_age_group": Banding(
        "customer_age",
        (0, 18, 25, 35, 45, 60, 120),
        ("Below 18", "18-25", "26-35", "36-45", "46-60", "60+"),
    ),
    "tenure_group": Banding(
        "customer_tenure_months",
        (0, 12, 36, 60, 120, 720),
        ("New", "Regular", "Experienced", "Loyal", "Very Loyal"),
    ),
    "previous_ticket_group": Banding(
        "previous_tickets", (-1, 2, 5, 10, 500), ("Low", "Medium", "High", "Very High")
    ),
    "satisfaction_category": Banding(
        "customer_satisfaction_score",
        (0, 2, 3, 4, 5),
        ("Poor", "Average", "Good", "Excellent"),
        include_lowest=True,
    ),
    "resolution_speed": Banding(
        "resolution_time_hours", (0, 24, 72, 10000), ("Fast", "Medium", "Slow")
    ),
    "response_speed": Banding(
        "first_response_time_hours", (0, 2, 8, 500), ("Fast", "Medium", "Slow")
    ),
    "complexity_category": Banding(
        "issue_complexity_score", (0, 3, 7, 10), ("Low", "Medium", "High")
    ),
}

# A string column with at least this many distinct values is treated as an identifier and not encoded.
MAX_CATEGORY_LEVELS = 100

# A complaint whose ratio of dictionary words is below this threshold is treated as gibberish.
MIN_KNOWN_RATIO = 0.5

# Knowledge base settings: embedding dimension, cases per suggestion, source tag and no-match fallback answer.
EMBEDDING_SIZE = 384
SOURCES_PER_ANSWER = 3
DOCUMENT_SOURCE = "customer_support_ticket"
NO_SOLUTION = "No relevant solution found."


def get_spelling_map(field: str) -> dict[str, str]:
    """Map each accepted lowercase spelling of a field's values to its canonical form."""
    return {value.lower(): value for value in ALLOWED_VALUES[field]} | SYNONYMS.get(
        field, {}
    )
