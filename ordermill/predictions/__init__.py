"""Predictive models that complement the marts. Each is evaluated on a holdout period."""
