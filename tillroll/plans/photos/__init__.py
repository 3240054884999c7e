"""Product photo validation, resizing, packing and feature extraction."""
