"""Model training and persistence: pipeline stages, segmentation, classifiers and the model store."""
