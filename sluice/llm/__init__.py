"""Training-data operators: deduplication, extraction, scoring, archives, chats and tokens.

Each module holds one operator over DataFrames and a query that applies it to a whole table.
Nothing else in the library depends on this package.
"""
