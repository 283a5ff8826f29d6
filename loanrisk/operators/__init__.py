"""DataFrame operators: fitted transforms, metrics, ordinals, folds and learners."""
