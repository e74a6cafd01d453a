"""Comparisons of cities by heat, stability and variability, and the tables behind exploratory charts."""
