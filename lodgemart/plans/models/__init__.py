"""Prediction and scoring models. Predictors are trained only on data from before a cutoff date."""
