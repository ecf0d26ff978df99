"""Models trained on the event log. Feature engineering, training and scoring all run as Spark jobs.

Models that take a ``cutoff`` train only on events before that date, so later events can be used
as a holdout set for evaluation.
"""
