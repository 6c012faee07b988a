"""Garimpo turns monthly dumps of Brazil's company registry into qualified sales leads, on Spark."""

from garimpo.config import Rules, ScoreWeights, Scoring, Sector

__all__ = ["Rules", "ScoreWeights", "Scoring", "Sector"]
