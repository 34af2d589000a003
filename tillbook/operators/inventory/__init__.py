"""Ingredient stock levels, consumption and costs.

An item's recipe is all recipe rows whose ``recipe_id`` matches its ``sku``. Stock is counted in
packs, while recipes and ``ing_weight`` (the pack size) use the ingredient's unit of measure.
"""
