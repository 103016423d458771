"""The late-dispatch model: features, scoring, training and analysis of its scores."""
