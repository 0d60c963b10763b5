"""End-to-end jobs that orchestrate loads, models and checks and publish the results."""
