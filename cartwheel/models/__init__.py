"""Predictive and statistical models.

Each ``train_*`` function saves its model to a new directory. The matching scoring function needs
only that directory, so training and scoring can run as separate jobs.
"""
