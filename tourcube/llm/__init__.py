"""Preparing training text for language models.

Each module holds one operator over a table of documents (or of embeddings): counting, storing
and packing tokens, mixing sources, finding languages and secrets, and removing repeated lines,
documents and vectors. ``jobs`` applies them to a folder of tables.

Operators take column names as arguments and ignore every other column, so tables may carry any
further columns. Intermediate tables go to a fresh folder under ``spark.checkpoint.dir``, which all
executors reach; a lost executor therefore costs only the tasks it was running.
"""
