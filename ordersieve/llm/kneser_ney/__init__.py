"""Interpolated modified Kneser-Ney language model (Chen and Goodman 1998) for perplexity scoring."""
