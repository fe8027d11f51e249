"""Train and publish the random forest fraud model, and evaluate alternative models."""
