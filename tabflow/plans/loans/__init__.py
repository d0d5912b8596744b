"""Loan default risk: training on historical loans and scoring applications."""
