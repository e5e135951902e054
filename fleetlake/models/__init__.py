"""Predictive models trained on the organized tables. Each is evaluated on an out-of-time holdout set."""
