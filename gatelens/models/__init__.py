"""Models of normal service behaviour.

Most operate on *points*: one row per service with log-scaled traffic ``q`` and failures ``s``,
as produced by :func:`gatelens.operators.points.service_points`.
"""
