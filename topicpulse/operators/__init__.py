"""Analytic operators: DataFrame-to-DataFrame functions on facts and taxonomy."""
