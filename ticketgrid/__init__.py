"""Turn geotagged complaint tickets into a feature table with calendar and weather context."""

__version__ = "0.1.0"
