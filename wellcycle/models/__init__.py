"""Training, evaluation and search for models that predict the next gas rate and plunger speed."""
