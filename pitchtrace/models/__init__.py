"""Jobs that fit models to tracking data or impute what the camera did not capture."""
