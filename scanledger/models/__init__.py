"""Models for effect estimation, prediction, forecasting, segmentation and topic modelling.

Predictive models are trained only on data available before their cutoff. They return the later rows with their actual
outcomes, so every run also serves as a holdout evaluation.
"""
