"""Sentence generation from signed words: training pairs, the sentence model and its evaluation."""
