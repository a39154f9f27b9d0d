"""Machine learning models trained on stored issues.

All supervised jobs follow the same workflow: train on issues created before a cutoff, save the
model, score every issue with the reloaded model, and write the `predictions` and `evaluation`
tables. Evaluation uses only labelled issues from the holdout set.
"""
