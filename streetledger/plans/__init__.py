"""Spark plan utilities shared by the operators: scratch tables, skew handling and concurrency."""
