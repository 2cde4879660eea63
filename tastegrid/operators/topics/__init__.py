"""Sentence-level topic modelling: term analysis, topic models and topic-to-aspect mapping."""
