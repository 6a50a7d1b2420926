"""Iterative algorithms and statistical models for spread analysis."""
