"""Preprocessing, four classifier families, model search and explanations.

Training DataFrames contain the raw input columns, a unique ``id``, the boolean label ``declined`` and,
for cross-validation, an integer ``fold``. A search fits dozens of models to the same rows, so
every trainer takes a list of fit specs and shares its data scans across them.
"""
