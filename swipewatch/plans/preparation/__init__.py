"""Data preparation: build labelled transactions with sequential ids from profiles and raw purchases."""
