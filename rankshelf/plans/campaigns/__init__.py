"""Evaluation of advertising campaigns by their effect on search positions."""
