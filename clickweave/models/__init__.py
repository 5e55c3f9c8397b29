"""Candidate generators and the reranker: fit, recommend, save and load."""
