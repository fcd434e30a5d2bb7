"""Predictive models for awards, and forecasts of obligations and payouts."""
