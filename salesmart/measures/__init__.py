"""Dashboard measures, evaluated at any grain and with any slicers."""

from salesmart.measures.report import MEASURES, evaluate

__all__ = ["MEASURES", "evaluate"]
