"""Reusable DataFrame transformations. They neither read inputs nor write outputs."""
