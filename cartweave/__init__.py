"""Spark jobs for a multi-tenant e-commerce bundle recommendation service.

``operators`` and ``learning`` contain DataFrame transformations. ``plans`` and ``streaming`` wrap
them in restartable jobs that publish to a :class:`Warehouse`. ``queries`` runs each of them against
a directory of Parquet tables with the default settings.
"""

from cartweave.session import build_session
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session"]
