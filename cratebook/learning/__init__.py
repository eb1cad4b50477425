"""Machine learning models trained on order data.

Features are aggregated with Spark and models are fitted with MLlib. Predictive models take a
cutoff and never train on later orders, so the actual values returned with each prediction can be
used for holdout evaluation.
"""
