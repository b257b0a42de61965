"""Classifiers, clustering models and word embeddings trained on counts and scores.

Inputs are the same as in ``phrasemill.analysis``. Training runs on the executors over the full
dataset. Only model parameters, whose number is independent of the data, are collected to the
driver between iterations.
"""
