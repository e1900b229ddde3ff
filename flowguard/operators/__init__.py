"""DataFrame-to-DataFrame operators: preparation, scoring, perturbation, metrics and training."""
