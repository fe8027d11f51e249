"""The feature table used for model training, and additional features derived from payment history."""
