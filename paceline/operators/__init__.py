"""The reports: pure DataFrame -> DataFrame transformations over all athletes."""
