"""Training-data preparation over large text corpora: one module per operation, and the ready-made jobs in ``jobs``."""
