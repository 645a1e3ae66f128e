"""Training-data operators: scoring, de-duplication, mixing, tokenising and archiving of text corpora."""
