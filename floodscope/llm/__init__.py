"""Preparing text, page, chat and vector tables for training language models."""
