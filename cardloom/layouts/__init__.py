"""Storage layouts for the catalog, each serving one access pattern without a full scan.

``postings`` serves substring searches, ``keyed`` key lookups, and ``ordered`` the id cap filter and
pagination. Each returns the same rows as the equivalent full scan in ``operators.routes``.
``served`` builds and opens all of the layouts together.
"""
