"""Operators: conform, split, profile, load, reconcile and stage-inventory logic."""
