"""Audit replicas of a WARC (ISO 28500) web archive using Merkle trees."""
