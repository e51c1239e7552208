"""Column vocabulary of raw depth picks and of the processed survey table."""

from __future__ import annotations

# The fourteen survey columns an ingest keeps, in stored order.
KNOWN_COLUMNS = (
    "survey_name",
    "survey_line",
    "vertex",
    "segment_id",
    "easting",
    "northing",
    "latitude",
    "longitude",
    "elevation",
    "aem_dem",
    "depth",
    "depth_confidence",
    "boundary_name",
    "age_type",
)

# Measurements that must be present (non-null, not NaN) for a pick to be usable.
MEASUREMENT_COLUMNS = ("easting", "northing", "elevation", "aem_dem", "depth")

# Columns without which an ingest cannot run at all.
REQUIRED_COLUMNS = MEASUREMENT_COLUMNS + ("depth_confidence",)

# Confidence code to weight. Matching is exact; any other code weighs 0.0.
CONFIDENCE_WEIGHTS = {"H": 1.0, "M": 0.5, "L": 0.2}

# Codes kept by the reports that look at confidence.
REPORTED_CONFIDENCE = ("H", "M")

# Columns of the processed table, in order.
PROCESSED_COLUMNS = KNOWN_COLUMNS + ("depth_conf_weight", "grid_x", "grid_y")

# Provenance columns carried by raw picks but not by the processed table.
PROVENANCE_COLUMNS = ("upload_id", "record_no")

# Cell and region edge lengths in projected metres.
CELL_SIZE_M = 100
REGION_SIZE_M = 50000

# Qualified name of the processed table in the session catalog.
DEFAULT_DATABASE = "survey"
DEFAULT_TABLE = "survey.base_processed"

# Report names, in publishing order.
REPORT_NAMES = ("survey_summary", "depth_anomaly", "boundary_depth", "regional_coverage")
CHART_NAMES = ("depth_vs_elevation", "anomaly_map", "named_boundaries", "regional_quality")
