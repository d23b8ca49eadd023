"""Feature preparation and the five models: linear, logistic, two forests and k-means.

Models require finite feature values. A fitted model stores its own feature scaling, so it scores
rows in original units. A model fitted on empty input predicts null instead of failing the job.
"""
