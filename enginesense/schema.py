"""Names shared by every job: the six sensor features, the label and keys."""

from __future__ import annotations

# The six engine sensor readings used as model features, in their canonical names.
FEATURES = [
    "Engine_rpm",
    "Lub_oil_pressure",
    "Fuel_pressure",
    "Coolant_pressure",
    "lub_oil_temp",
    "Coolant_temp",
]

# The binary condition label: 1 means breakdown, 0 normal.
LABEL = "Engine_Condition"

# The seven analysed columns: features followed by the label.
COLUMNS = FEATURES + [LABEL]

KEY = "reading_id"
VEHICLE = "vehicle_id"
RECORDED_AT = "recorded_at"

REQUEST_KEY = "request_id"

# Column names as the source systems deliver them, mapped to canonical names.
SOURCE_TO_CANONICAL = {
    "Engine rpm": "Engine_rpm",
    "Lub oil pressure": "Lub_oil_pressure",
    "Fuel pressure": "Fuel_pressure",
    "Coolant pressure": "Coolant_pressure",
    "lub oil temp": "lub_oil_temp",
    "Coolant temp": "Coolant_temp",
    "Engine Condition": "Engine_Condition",
}

# Display text of the label values.
BREAKDOWN_TEXT = "Breakdown"
NORMAL_TEXT = "Not breakdown"
