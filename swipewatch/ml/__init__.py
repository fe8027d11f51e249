"""The fraud model: input features, training, model storage and scoring with a released forest."""
