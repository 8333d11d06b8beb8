"""Fraud scoring, alert triage and monitoring for card payments, on Apache Spark."""

from fraudsieve.model.forest import ForestSettings, FraudModel
from fraudsieve.plans.ingest import load_files
from fraudsieve.plans.monitoring import InputOptions, run_monitoring
from fraudsieve.session import build_session

__all__ = [
    "ForestSettings",
    "FraudModel",
    "InputOptions",
    "build_session",
    "load_files",
    "run_monitoring",
]
