"""Spark jobs for road-traffic congestion, air quality and passenger survival analysis.

``functions`` contains column expressions, ``operators`` DataFrame transformations and fitted
stages, ``sources`` readers and table storage, ``plans`` the three batch pipelines built from them,
and ``streaming`` their streaming counterparts.
"""

__version__ = "0.2.0"
