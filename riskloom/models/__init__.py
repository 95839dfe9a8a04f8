"""Model fitting and tuning. Training data stays distributed; only aggregates and coefficients are collected."""
