"""Statistical models of work units and items.

Spark partitions and shuffles the rows, and NumPy processes one Arrow batch at a time inside the tasks. Only
model-sized results, such as a subtheme matrix, are collected to the driver, never the full dataset.
"""
