"""Model families, hyperparameter search and the training run lifecycle, built on Spark ML."""
