"""Audits for data anomalies that the declared validation rules do not cover."""
