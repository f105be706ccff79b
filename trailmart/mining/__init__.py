"""Frequent pattern mining on page sequences and quoted plans."""
