"""Query plan helpers that keep tasks balanced under key skew."""
