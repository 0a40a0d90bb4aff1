"""Catalogue graph: sites, organisations, packages, licences and resources as typed entity tables,
with relationship edges and classification labels.

An entity is identified by (type, qualified name) within a portal. Lookups and
get-or-create steps are joins over whole tables, never per-row calls.
"""
