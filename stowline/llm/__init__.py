"""Operators that turn raw documents, pages, conversations and vectors into
training data."""
