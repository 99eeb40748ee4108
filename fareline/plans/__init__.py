"""Pipelines that move trips through the layers and record their runs."""
