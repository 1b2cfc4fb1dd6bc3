"""Spark jobs that compute recommended controller settings from the cycle data of plunger-lift gas wells."""

__version__ = "0.1.0"
