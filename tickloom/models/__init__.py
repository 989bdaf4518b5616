"""Training set preparation and model fitting, persistence and scoring."""
