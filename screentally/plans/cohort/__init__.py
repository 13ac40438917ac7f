"""Marketing cohort metrics: size, reach, and conversion to movie purchases."""
