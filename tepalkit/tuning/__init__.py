"""Choosing hyperparameters: cross-validated grids and the step search."""
