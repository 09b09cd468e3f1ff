"""Estimators and models fitted on matched assignments."""
