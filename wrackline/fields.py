"""Names and types of the required fields for samples and species estimates."""

from collections.abc import Collection

POSITION_FIELDS = ("latitude", "longitude")

LABEL_FIELDS = (
    "ocean",
    "region",
    "marine_setting",
    "sampling_method",
    "unit",
    "concentration_class_range",
    "concentration_class_text",
    "organization",
)

MEASURE_FIELDS = ("measurement", "water_sample_depth")

SAMPLE_FIELDS = (*POSITION_FIELDS, *LABEL_FIELDS, "full_date", *MEASURE_FIELDS)

NUMERIC_FIELDS = (*POSITION_FIELDS, *MEASURE_FIELDS)

# The standard concentration classes, from cleanest to most polluted.
CONCENTRATION_CLASSES = ("Very Low", "Low", "Medium", "High", "Very High")
HIGH_CLASSES = ("High", "Very High")

# Maximum length, in code points, that the warehouse accepts for each label.
MAX_LENGTHS = {
    label: 64 if label == "concentration_class_range" else 255 for label in LABEL_FIELDS
}


def exceeds_max_length(columns: Collection[str]) -> str:
    """Return a SQL predicate that is true if any label in ``columns`` exceeds its maximum length."""
    conditions = [
        f"length({label}) > {limit}"
        for label, limit in MAX_LENGTHS.items()
        if label in columns
    ]
    return " OR ".join(conditions) or "false"
