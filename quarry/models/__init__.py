"""MLlib pipelines: the session conversion classifier and the image classifiers."""
