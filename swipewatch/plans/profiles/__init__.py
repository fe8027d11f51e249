"""Customer profile updates, estimation and segmentation."""
