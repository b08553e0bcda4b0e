"""Models trained on posts and messages: classifiers, forecasts, clusters, themes and embeddings."""
