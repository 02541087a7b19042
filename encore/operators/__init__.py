"""Reusable distributed operators: keys, order statistics, hierarchies,
integrity checks, profiles, sampling, neighbours, models and evaluation."""
