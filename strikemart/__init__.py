"""strikemart: a Spark-native warehouse for aircraft wildlife strike reports.

It stages raw report batches, checks them against data rules, builds a star
schema (eleven dimensions and a fact) in full, incrementally or from a file
stream, profiles the raw data and serves dashboard reports, all as DataFrame
operators that run on Spark at scale.
"""
