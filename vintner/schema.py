"""Names shared by every job: the wine measurements, the grade and the registry stages."""

from __future__ import annotations

# The eleven lab measurements, as the lab writes them in export headers.
MEASUREMENTS_AS_WRITTEN = [
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

# The grade column, the regression label.
LABEL = "quality"

# Header names a lab export must carry, in their usual order.
EXPORT_HEADER = MEASUREMENTS_AS_WRITTEN + [LABEL]

# The measurements as stored in tables: each space replaced by an underscore.
MEASUREMENTS = [name.replace(" ", "_") for name in MEASUREMENTS_AS_WRITTEN]

# The derived feature: fixed plus volatile acidity.
TOTAL_ACIDITY = "total_acidity"

# Model inputs, in the order they are assembled into a vector.
FEATURES = MEASUREMENTS + [TOTAL_ACIDITY]

# Key of a lab sample; never a feature.
SAMPLE_KEY = "sample_ref"

# Registry stages.
STAGE_NONE = "None"
STAGE_STAGING = "Staging"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"

# Tracking-store tag keys that carry a run's name and its parent.
TAG_RUN_NAME = "mlflow.runName"
TAG_PARENT_RUN = "mlflow.parentRunId"
