"""DataFrame-to-DataFrame building blocks: splits, profiles, features, metrics, model."""
