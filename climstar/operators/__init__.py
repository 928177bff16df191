"""Reusable table operators: imputation, dense keys, series, geographic pairs."""
