"""Propensity pipeline stages that apply the operators to the bank's tables."""
