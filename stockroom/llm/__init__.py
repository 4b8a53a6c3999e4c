"""Training-data operators: scoring, filtering, de-duplicating, mixing and sharding large text collections.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this package.
"""
