"""tillstar: a PySpark sales analytics engine for a retail chain's raw exports.

Lands the shop systems' exports as bronze text tables, cleans, types,
de-duplicates and links them into silver tables, builds a star schema
(gold) and answers sales, data-quality and customer questions over it.
"""
