"""The stroke-risk preset: column roles, request rules and defaults.

Operators never hard-code these; jobs pass them in.  Another table with a rare
binary label only needs a different ``FeatureSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of a labelled table."""

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    # Predictor order of the ordinal ("comparison") recipe.
    ordinal_order: tuple[str, ...] = field(default=())

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.ordinal_order or (self.categorical + self.numeric)


# Columns of the patient export, in table order.
PATIENT_COLUMNS = (
    "id", "gender", "age", "hypertension", "heart_disease", "ever_married",
    "work_type", "Residence_type", "avg_glucose_level", "bmi", "smoking_status",
    "stroke",
)

PATIENT_TYPES = {
    "id": "bigint", "gender": "string", "age": "double", "hypertension": "int",
    "heart_disease": "int", "ever_married": "string", "work_type": "string",
    "Residence_type": "string", "avg_glucose_level": "double", "bmi": "double",
    "smoking_status": "string", "stroke": "int",
}

# Five text columns, in the order their one-hot blocks are assembled.
CATEGORICAL = ("gender", "ever_married", "work_type", "Residence_type", "smoking_status")
# Numeric predictors, in the order they follow the one-hot blocks.
NUMERIC = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")
# Continuous measurements profiled by the density, box and spread reports.
MEASURES = ("age", "avg_glucose_level", "bmi")
# Numeric columns summarised by describe_numeric and correlated pairwise.
NUMERIC_WITH_LABEL = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "stroke")
# The eight categorical columns counted per level, label included.
COUNTED = ("gender", "hypertension", "heart_disease", "ever_married", "work_type",
           "Residence_type", "smoking_status", "stroke")
# The seven risk factors whose stroke rate is reported per level.
RISK_FACTORS = ("gender", "hypertension", "heart_disease", "ever_married", "work_type",
                "Residence_type", "smoking_status")
# The ten predictors of the ordinal recipe, in table order.
ORDINAL_PREDICTORS = ("gender", "age", "hypertension", "heart_disease", "ever_married",
                      "work_type", "Residence_type", "avg_glucose_level", "bmi",
                      "smoking_status")

STROKE = FeatureSpec(
    key="id", label="stroke", numeric=NUMERIC, categorical=CATEGORICAL,
    ordinal_order=ORDINAL_PREDICTORS,
)

# Allowed levels of the five text fields of a scoring request, exact spelling.
REQUEST_LEVELS = {
    "gender": ("Male", "Female", "Other"),
    "ever_married": ("Yes", "No"),
    "work_type": ("Private", "Self-employed", "Govt_job", "children", "Never_worked"),
    "Residence_type": ("Urban", "Rural"),
    "smoking_status": ("formerly smoked", "never smoked", "smokes", "Unknown"),
}

# Defaults of the optional request fields, applied when a field is absent or null.
REQUEST_DEFAULTS = {
    "gender": "Male", "hypertension": 0, "heart_disease": 0, "ever_married": "No",
    "work_type": "Private", "Residence_type": "Urban", "bmi": 25.0,
    "smoking_status": "Unknown",
}

# Fields a request must carry.
REQUEST_REQUIRED = ("age", "avg_glucose_level")
# Inclusive numeric ranges; None means unbounded on that side.
REQUEST_RANGES = {"age": (0.0, 120.0), "avg_glucose_level": (0.0, None), "bmi": (0.0, None)}
# Binary flags of a request.
REQUEST_FLAGS = ("hypertension", "heart_disease")

# Risk-tier bounds of the dashboard: strictly above each bound.
TIER_MEDIUM = 0.5
TIER_HIGH = 0.8
