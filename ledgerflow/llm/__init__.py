"""Operators that turn raw web text into language-model training data:
quality rules and scores, duplicate and benchmark-leak removal, tokens,
archives, licences and chat formatting."""
