"""Score transactions and requests with published models, and explain the scores."""
