"""Outlines, distances and surfaces, built from equi-joins on grid cells, bands and tree nodes."""
