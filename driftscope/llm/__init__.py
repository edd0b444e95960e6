"""Preparation of training corpora: rules, de-duplication, redaction, mixing, tokens."""
