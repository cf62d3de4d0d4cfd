"""Geographic and date constants used by the named queries."""

from datetime import datetime, timezone

from kerbflow.box import Box

# Bounding box (lat_min, lat_max, lon_min, lon_max) and coarse grid cell of the busiest hub.
HUB_BOUNDS = (39.7507, 39.7545, -104.9733, -104.9685)
HUB = Box.of(HUB_BOUNDS)
HUB_LOCATION = (39.75, -104.97)

# Bounding box of the city and its surroundings, and the local length of a degree of longitude
# relative to a degree of latitude.
REGION = Box(39, 41, -106, -104)
LONGITUDE_SCALE = 0.77

# Models are trained on readings ingested before this timestamp and applied to the rest.
TRAINING_CUTOFF = datetime(2025, 3, 5, tzinfo=timezone.utc)
