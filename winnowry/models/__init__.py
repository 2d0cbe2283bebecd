"""Training and scoring for classification, clustering and recommendation models."""
